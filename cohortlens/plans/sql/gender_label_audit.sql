-- Each raw gender text with its label and user count.
SELECT gender AS raw_gender, CASE
      WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('female', 'trans femme', 'femboy', 'femenino') THEN 'Female'
      WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('male', 'man', 'masculino') THEN 'Male'
      WHEN lower(regexp_replace(gender, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) IN ('non binary', 'non-binary', 'no binarix', 'nonbinary', 'gender fluid',
        'no binary', 'fluid', 'nb', 'no binario') THEN 'Non-binary'
      ELSE 'Other'
    END AS label, CAST(COUNT(*) AS BIGINT) AS users
FROM users GROUP BY gender
