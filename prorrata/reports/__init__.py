"""The six management reports, their XML exports, and a runner that generates them all.

The weekly, expense type and interval reports count a payment once per matching charge on that
month's statements. This fan-out is computed by multiplying by the charge count rather than joining
payments to charges. See `prorrata.analytics` for equivalents without double counting.
"""
