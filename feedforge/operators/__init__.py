"""DataFrame-to-DataFrame steps of the medallion flow.

``quality``   the reject gate, the named expectations and their counters.
``cleanse``   typing, deduplication and the Silver projection.
``summaries`` the Gold summaries, their ranking and approximate monitors.
``audits``    checks and diffs over stored layers.
"""
