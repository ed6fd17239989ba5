SELECT day.key::DATE AS rate_date, quote.key AS currency, quote.value::DOUBLE AS rate_per_gbp
FROM (SELECT content FROM api_documents WHERE filename = 'fx_rates.json'),
     json_each(content, '$.rates') AS day,
     json_each(day.value) AS quote
