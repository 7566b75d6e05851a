"""Dashboard and planning reports.

Functions with a `nested` argument read the warehouse table; the others read raw source rows and
ignore unparseable values. Strings are grouped exactly as stored, and nulls form their own group.
"""
