-- requires: checked_rows, clean_candles, landed_pages, page_elements, decoded_candles, checked_decoded, appended_bronze
SELECT * FROM appended_bronze
