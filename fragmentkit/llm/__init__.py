"""Training corpus preparation: deduplication, filtering, mixing, sharding and archive audits.

A document table has an integer `doc_id` and a `text` column; some operators also need `lang` or `source`. Unless
an operator documents otherwise, null text is treated as an empty string, a null `doc_id` ranks last when selecting
a single row, extra columns are ignored or passed through regardless of name, and empty input yields empty output.
"""
