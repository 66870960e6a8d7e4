-- requires: landed_pages, page_elements, decoded_candles
SELECT * FROM decoded_candles WHERE exchange = 'binance'
