-- All raw ledger lines, each with its key, account code, typed amounts and expense flag.
SELECT line.*, spelled.key, nullif(trim(line.account, ' '), '') AS code,
       closing.value AS closing, opening.value AS opening,
       coalesce(regexp_matches(upper(line.description), 'EVENTO|SINISTRO|DESPESA'),
                false) AS expense
FROM ledger_lines AS line
LEFT JOIN key_of_spelling AS spelled ON spelled.spelling = line.registry_id
LEFT JOIN value_of_amount AS closing ON closing.text = line.amount
LEFT JOIN value_of_amount AS opening ON opening.text = line.opening_amount
