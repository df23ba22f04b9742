-- Labelled review corpus: one row per file whose name ends in txt, first line as text.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
)
SELECT id, text, label, split FROM corpus
