"""End-to-end jobs over the five layers.

``incremental`` the imperative flow: Bronze snapshot, gate, Silver upsert, Gold rebuild,
                runnable as one call or as three separately scheduled stages.
``declarative`` the full-refresh flow: every table recomputed from the current feed, Silver
                deduplicated before its named expectations.
``replay``      the landing history applied batch after batch, resumable.
"""
