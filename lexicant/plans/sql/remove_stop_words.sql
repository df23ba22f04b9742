-- Word tokens without stop words, renumbered within each review.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
docs AS (
    SELECT id, label, split,
           list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'),
                       lambda t: NOT list_contains(['the', 'a', 'an', 'and', 'of', 'to', 'is', 'was', 'not', 'it', 'in', 'this', 'that', 'but', 'for', 'with', 'as', 'on', 'at', 'no', 'so', 'all', 'be', 'his', 'her', 'they', 'very'], t)) AS terms
    FROM corpus
)
SELECT id, unnest(range(len(terms)))::INTEGER AS pos, unnest(terms) AS token FROM docs
