"""The commands, called as a scheduler calls them."""

import pytest

from lakeloom.cli import main
from lakeloom.search.embedding import EmbeddingModel
from lakeloom.taxi.dimensions import DIM_VENDOR

BY_LENGTH = EmbeddingModel(
    "length", lambda: lambda texts: [[len(text), 100] for text in texts]
)


def test_the_warehouse_check_fails_on_a_broken_star(lake, small_data_dir):
    main(["refresh-warehouse", "--lake", lake.root, "--input", small_data_dir])
    main(["check-warehouse", "--lake", lake.root])
    main(["clean-trips", "--lake", lake.root])
    assert not lake.read("silver.clean_trips").isEmpty()
    lake.save(DIM_VENDOR.table, lake.read(DIM_VENDOR.table).filter("vendor_id != 2"))
    with pytest.raises(SystemExit, match="fact_trip.vendor_sk"):
        main(["check-warehouse", "--lake", lake.root])


def test_a_search_shows_passages(lake, small_data_dir, capsys):
    main(["build-index", "--lake", lake.root, "--input", small_data_dir])
    main(["search", "--lake", lake.root, "author"])
    assert ".md" in capsys.readouterr().out
    main(["search", "--lake", lake.root, "--language", "French", "author"])
    assert ".md" not in capsys.readouterr().out
    main(
        [
            "search",
            "--lake",
            lake.root,
            "--embedding",
            f"{__name__}:BY_LENGTH",
            "wordthatisnowhere",
        ]
    )
    assert ".md" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("replicate-customers", "silver.customers"),
        ("customer-history", "gold.dim_customer"),
        ("build-features", "features.training_set"),
        ("refresh-features", "features.views.TS_DEMAND_FEATURES.v1"),
        ("route-support", "support.routed_messages"),
        ("redact-messages", "support.redacted_messages"),
        ("score-reviews", "reviews.sentiment"),
        ("refresh-index", "search.postings"),
    ],
)
def test_a_command_fills_its_table(lake, small_data_dir, command, table):
    main([command, "--lake", lake.root, "--input", small_data_dir])
    assert not lake.read(table).isEmpty()
