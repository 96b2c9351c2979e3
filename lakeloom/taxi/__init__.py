"""The taxi warehouse: loads landing files into bronze (raw), silver (validated) and gold (star schema) layers."""
