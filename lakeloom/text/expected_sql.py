"""Independent DuckDB reference SQL that computes the text queries' expected results from the raw tables."""


def _tokenize_sql(table: str, key_col: str, text_col: str) -> str:
    return rf"""(
    SELECT {key_col}, unnest(found) AS word, lower(unnest(found)) AS term, generate_subscripts(found, 1) AS place
    FROM (SELECT DISTINCT {key_col}, regexp_extract_all({text_col}, '[\pL\pN]+') AS found FROM {table}))"""


def _list_terms_sql(*list_names: str) -> str:
    return f"(SELECT term FROM word_lists WHERE list_name IN ({', '.join(map(repr, list_names))}))"


_MESSAGE_WORDS = _tokenize_sql("support_messages", "message_id", "message")

REVIEW_SENTIMENT = f"""
WITH hits AS (
    SELECT review_id, term, weight * CASE WHEN earlier IN {_list_terms_sql("negation")} THEN -1 ELSE 1 END AS hit
    FROM (SELECT *, lag(term) OVER (PARTITION BY review_id ORDER BY place) AS earlier
          FROM {_tokenize_sql("product_reviews", "review_id", "review")})
    LEFT JOIN (FROM word_lists WHERE list_name = 'sentiment') USING (term))
SELECT review_id, coalesce(sum(hit), 0)::BIGINT AS score, count(*) FILTER (hit > 0) AS positive_hits,
    count(*) FILTER (hit < 0) AS negative_hits,
    CASE WHEN count(term) = 0 THEN 'unknown'
        ELSE ['neutral', 'positive', 'negative', 'mixed'][1 + sign(positive_hits) + 2 * sign(negative_hits)]
    END AS sentiment
FROM (SELECT DISTINCT review_id FROM product_reviews) LEFT JOIN hits USING (review_id) GROUP BY review_id
"""

PRODUCT_SCORECARD = f"""
SELECT product_id, count(review_id) AS reviews, count(*) FILTER (score < 0) AS negative_reviews,
    avg(score) AS avg_score, avg(stars) AS avg_stars, coalesce(any_value(units), 0)::BIGINT AS units_sold
FROM product_catalog
LEFT JOIN (SELECT DISTINCT review_id, product_id, stars FROM product_reviews) USING (product_id)
LEFT JOIN ({REVIEW_SENTIMENT}) USING (review_id)
LEFT JOIN (SELECT product_id, sum(units_sold) AS units
           FROM (SELECT DISTINCT ON (product_id, store_id, sale_date) * FROM daily_sales ORDER BY loaded_at DESC)
           GROUP BY product_id) USING (product_id)
GROUP BY product_id
"""

MESSAGE_ROUTES = f"""
WITH scores AS (
    SELECT message_id, list_name, sum(weight)::BIGINT AS score
    FROM (SELECT DISTINCT message_id, term FROM {_MESSAGE_WORDS}) JOIN word_lists USING (term)
    WHERE list_name IN ('Billing', 'Technical Support', 'Account Management', 'General Inquiry')
    GROUP BY ALL HAVING score > 0)
SELECT message_id, received_at, coalesce(list_name, 'General Inquiry') AS category, coalesce(score, 0) AS score
FROM support_messages
LEFT JOIN (SELECT DISTINCT ON (message_id) * FROM scores ORDER BY score DESC, list_name) USING (message_id)
"""

MESSAGE_FIELDS = f"""
SELECT message_id, first(word ORDER BY place) FILTER (term IN {_list_terms_sql("first_name")}) AS name,
    first(word ORDER BY place) FILTER (term IN {_list_terms_sql("city")}) AS city
FROM support_messages LEFT JOIN {_MESSAGE_WORDS} USING (message_id) GROUP BY message_id
"""

REDACTED_MESSAGES = rf"""
WITH pieces AS (
    SELECT message_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT message_id, regexp_extract_all(message, '[\pL\pN]+|[^\pL\pN]+') AS found FROM support_messages)),
kinds AS (
    SELECT *, CASE
        WHEN lower(piece) IN {_list_terms_sql("street", "city")} THEN 'ADDRESS'
        WHEN regexp_full_match(piece, '[0-9]+') AND gap = ' ' AND next_term IN {_list_terms_sql("street")} THEN 'ADDRESS'
        WHEN lower(piece) IN {_list_terms_sql("first_name", "last_name")} THEN 'NAME' END AS kind
    FROM (SELECT *, lead(piece) OVER text AS gap, lower(lead(piece, 2) OVER text) AS next_term
          FROM pieces WINDOW text AS (PARTITION BY message_id ORDER BY place))),
shown AS (
    SELECT * FROM kinds WINDOW text AS (PARTITION BY message_id ORDER BY place)
    QUALIFY (piece = ' ' AND lag(kind) OVER text = lead(kind) OVER text
        OR lag(piece) OVER text = ' ' AND lag(kind, 2) OVER text = kind) IS NOT true)
SELECT message_id, coalesce(string_agg(coalesce('[' || kind || ']', piece), '' ORDER BY place), message) AS redacted,
    count(*) FILTER (kind = 'NAME')::INT AS name_count, count(*) FILTER (kind = 'ADDRESS')::INT AS address_count
FROM support_messages LEFT JOIN shown USING (message_id) GROUP BY message_id, message
"""

CHAT_REQUESTS = """
SELECT 'Is this product suitable for outdoor use? Product: ' || description AS prompt,
    to_json([{'role': 'user', 'content': prompt}])::VARCHAR AS request_json, count(*) AS products,
    min(product_id) AS first_product_id
FROM product_catalog WHERE description IS NOT NULL GROUP BY description
"""
