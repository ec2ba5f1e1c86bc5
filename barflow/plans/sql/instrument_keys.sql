SELECT symbol, token, instrument_token, symbol || '.NS' AS vendor_ticker, trading_symbol, 'NSE|' || CAST(token AS VARCHAR) AS feed_key
FROM instruments
