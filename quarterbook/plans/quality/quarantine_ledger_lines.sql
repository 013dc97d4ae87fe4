SELECT line_id, delivery_id, registry_id, amount,
       if(key IS NULL, ['bad_key'], []) ||
       CASE WHEN coalesce(trim(amount, ' '), '') = '' THEN ['missing_amount']
            WHEN closing IS NULL THEN ['bad_amount']
            ELSE [] END AS reasons
FROM typed_lines
WHERE expense AND (key IS NULL OR closing IS NULL)
