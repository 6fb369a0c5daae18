WITH points AS (
    SELECT kind, venue, year, ln(count(*)) AS y FROM papers
    WHERE venue IS NOT NULL AND year BETWEEN 1950 AND 2024 GROUP BY kind, venue, year
)
SELECT kind, venue, count(*)::INTEGER AS n_years, max(year) AS last_year,
       exp(regr_slope(y, year)) AS yearly_factor,
       exp(regr_intercept(y, year) + regr_slope(y, year) * (max(year) + 1)) AS next_papers
FROM points
GROUP BY kind, venue
HAVING count(*) >= 5
