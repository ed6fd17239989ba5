SELECT DISTINCT doc_no, doc_type, placement_ref,
       strptime(doc_date, '%d/%m/%Y')::DATE AS document_date,
       (net_amount::DECIMAL(18, 2) * if(doc_type = 'CRN', -1, 1))::DECIMAL(18, 2) AS net_amount_local,
       currency, strptime(modified_at, '%d/%m/%Y %H:%M') AS modified_at
FROM fin_transactions
