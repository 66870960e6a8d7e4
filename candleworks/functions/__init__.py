"""Column expressions: epochs and buckets, calendar attributes, candle checks."""
