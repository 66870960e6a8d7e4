"""Pure ``DataFrame -> DataFrame`` operators over candles, pages and bars."""
