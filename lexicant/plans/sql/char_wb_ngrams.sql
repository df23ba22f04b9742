-- Character 3- to 5-grams inside space-padded words.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
words AS (
    SELECT id, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda w: w <> '') AS ws FROM corpus
),
word AS (
    SELECT id, unnest(range(len(ws))) AS word, ' ' || unnest(ws) || ' ' AS pw FROM words
),
ns AS (SELECT unnest([3, 4, 5]) AS n),
sliding AS (
    SELECT id, word, n, unnest(range(length(pw) - n + 1)) AS pos, pw
    FROM word, ns WHERE n < length(pw)
),
whole AS (
    SELECT id, word, n, 0 AS pos, pw FROM word, ns WHERE n = greatest(length(pw), 3)
)
SELECT id, word::INTEGER AS word, n::INTEGER AS n, pos::INTEGER AS pos, substring(pw, pos + 1, n) AS gram FROM sliding
UNION ALL
SELECT id, word::INTEGER, n::INTEGER, pos::INTEGER, pw FROM whole
