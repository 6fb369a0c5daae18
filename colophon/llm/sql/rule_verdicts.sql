WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_symbols <= 25 * n_words
        AND 100 * len(regexp_extract_all(body, '[A-Z]')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 40 * word_chars
        AND 100 * n_dup_lines <= 50 * len(lines) AS kept
FROM split LEFT JOIN covered USING (doc_id)
