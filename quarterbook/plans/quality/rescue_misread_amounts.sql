WITH parts AS (
    SELECT *, regexp_extract(amount, '[0-9.,]*[0-9]') AS figure,
           regexp_replace(regexp_replace(amount, '[0-9.,]*[0-9]', '#'), '[\s\v]', '', 'g') AS frame
    FROM typed_lines
), marked AS (
    SELECT *,
           regexp_full_match(figure, '([0-9]*|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?') AS native,
           NOT native AND regexp_matches(figure, '\.[0-9]+$') AS point
    FROM parts
    WHERE regexp_replace(regexp_replace(frame, 'R\$(.*#)', '\1'), '[+-](.*#)', '\1') IN ('#', '(#)')
)
SELECT line_id, delivery_id, amount,
       concat_ws('+', if(frame LIKE '%$%', 'currency_sign', NULL),
                 if(frame LIKE '%(%', 'parentheses', NULL), if(point, 'point_decimal', NULL))
           AS notation,
       closing AS read_as,
       TRY_CAST(if(regexp_matches(frame, '[(-]'), '-0', '0') || CASE
           WHEN native THEN translate(figure, ',.', '.')
           WHEN regexp_full_match(figure, '([0-9]*|[0-9]{1,3}((,[0-9]{3})+|(\.[0-9]{3})+))\.[0-9]+')
           THEN translate(regexp_replace(figure, '\.([0-9]+)$', ':\1'), ':.,', '.')
       END AS DECIMAL(15, 2)) AS meant
FROM marked
WHERE notation <> ''
