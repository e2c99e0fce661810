SELECT symbol,
    'https://prices.example/v1/eod?symbols=' || replace(url_encode(symbol), '%20', '+') AS history_url,
    'https://prices.example/v1/eod/latest?symbols=' || replace(url_encode(symbol), '%20', '+') AS latest_url
FROM listings
