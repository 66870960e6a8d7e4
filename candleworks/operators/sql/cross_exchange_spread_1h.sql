-- requires: checked_rows, clean_candles, bars_1h
SELECT b.symbol, b.tf_time, b.close AS binance_close, k.close AS kucoin_close, k.close - b.close AS spread,
       CASE WHEN b.close = 0 THEN NULL ELSE (k.close - b.close) / b.close END AS spread_rel,
       CASE WHEN b.volume = 0 THEN NULL ELSE k.volume / b.volume END AS volume_ratio
FROM bars_1h b JOIN bars_1h k ON b.symbol = k.symbol AND b.tf_time = k.tf_time
WHERE b.exchange = 'binance' AND k.exchange = 'kucoin'
