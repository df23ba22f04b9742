-- First 10 misclassified test files of each document run, with their first line.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
errors AS (
    SELECT run_id, file_path, probability, label,
           row_number() OVER (PARTITION BY run_id ORDER BY file_path) AS rank
    FROM doc_predictions WHERE prediction <> label
)
SELECT e.run_id, e.rank::INTEGER AS rank, e.file_path AS id, e.probability, e.label,
       CASE WHEN strpos(r.content, chr(10)) > 0 THEN substr(r.content, 1, strpos(r.content, chr(10))) ELSE r.content END AS text
FROM errors e LEFT JOIN review_files r ON r.file_path = e.file_path
WHERE e.rank <= 10
