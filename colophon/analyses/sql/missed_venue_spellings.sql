WITH spellings AS (
    SELECT booktitle, count(*) AS n_papers FROM inproceedings
    WHERE booktitle NOT IN (SELECT venue FROM venue_areas) GROUP BY booktitle
)
SELECT booktitle, venue, area, n_papers
FROM spellings JOIN venue_areas ON contains(
    lower(regexp_replace(' ' || booktitle || ' ', '[^\p{L}\p{Nd}]+', ' ', 'g')),
    lower(regexp_replace(' ' || venue || ' ', '[^\p{L}\p{Nd}]+', ' ', 'g'))
)
