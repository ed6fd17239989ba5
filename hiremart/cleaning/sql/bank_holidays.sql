SELECT area.key AS division, (event.value ->> 'date')::DATE AS holiday_date, event.value ->> 'title' AS holiday_name
FROM (SELECT content FROM api_documents WHERE filename = 'bank_holidays.json'),
     json_each(content) AS area,
     json_each(area.value, '$.events') AS event
