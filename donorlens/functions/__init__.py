"""Column-to-Column functions: fills, code decoding, buckets, dates and amounts.

Every function here builds a Catalyst expression from built-in functions, so rows stay in
the JVM inside whole-stage code generation; none of them runs Python per row.
`clean` holds the field cleaning, `money` the amount splitting, exact sums and ratios.
"""
