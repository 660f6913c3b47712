"""Column expressions: detection rules, scores, decoders and time arithmetic.

Expressions that analysts can also call from SQL are defined once, as SQL expression builders (``*_sql``),
so that built-in jobs and custom rules stay consistent.
"""
