"""Reference SQL for DuckDB: an independent statement of what some jobs return.

Each constant computes one job's result over the source tables, registered as
views under their names (``job_postings``, ``repositories``,
``survey_responses``, ``event_messages``).  Tests run both and compare the
rows.  Jobs whose result cannot be stated this way (approximate sketches,
streams across restarts, file round trips) have no entry.
"""

from __future__ import annotations

# Silver postings: whole-row dedup, required title and company, space-only trim,
# safe salary parsing and the three accepted timestamp layouts.
SILVER_JOBS = """
SELECT trim(lower(title), ' ') AS job_title,
       trim(company.display_name, ' ') AS company,
       trim(location.display_name, ' ') AS location,
       TRY_CAST(salary_min AS DOUBLE) AS salary_min,
       TRY_CAST(salary_max AS DOUBLE) AS salary_max,
       trim(category.label, ' ') AS category,
       trim(contract_type, ' ') AS contract_type,
       trim(contract_time, ' ') AS contract_time,
       coalesce(try_strptime(created, '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(created, '%Y-%m-%d %H:%M:%S'),
                try_strptime(created, '%Y-%m-%d')) AS created_at,
       'adzuna' AS source
FROM (SELECT DISTINCT * FROM job_postings)
WHERE title IS NOT NULL AND company.display_name IS NOT NULL
"""

# A repository counter as a 32-bit integer: parsed as a number, truncated toward
# zero, null when unparseable, NaN or out of range.
_INT = ("CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) "
        "OR TRY_CAST({c} AS DOUBLE) >= 2147483648 OR TRY_CAST({c} AS DOUBLE) <= -2147483649 "
        "THEN NULL ELSE CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER) END")

_TS = ("coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ'), "
       "try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d'))")

# Silver repositories: latest record per id, then name and language required.
SILVER_REPOSITORIES = f"""
SELECT id AS repository_id, trim(name, ' ') AS repository_name,
       trim(full_name, ' ') AS full_name, trim(lower(language), ' ') AS language,
       stars, {_INT.format(c='forks_count')} AS forks,
       {_INT.format(c='open_issues_count')} AS open_issues,
       {_TS.format(c='created_at')} AS created_at, updated AS updated_at,
       {_TS.format(c='pushed_at')} AS pushed_at, html_url,
       trim(owner.login, ' ') AS owner, 'github' AS source
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY collection_date DESC NULLS LAST,
                               updated DESC NULLS LAST, stars DESC NULLS LAST,
                               search_language ASC NULLS LAST) AS rn
  FROM (SELECT *, {_INT.format(c='stargazers_count')} AS stars,
               {_TS.format(c='updated_at')} AS updated FROM repositories)
)
WHERE rn = 1 AND name IS NOT NULL AND language IS NOT NULL
"""

# Silver survey: response id required, answers trimmed of spaces, pay parsed.
SILVER_SURVEY = """
SELECT ResponseId AS developer_id, trim(Country, ' ') AS country,
       trim(Employment, ' ') AS employment, trim(RemoteWork, ' ') AS remote_work,
       trim(DevType, ' ') AS dev_type, trim(YearsCodePro, ' ') AS years_code_pro,
       TRY_CAST(ConvertedCompYearly AS DOUBLE) AS salary_yearly,
       LanguageHaveWorkedWith AS languages_used, LanguageWantToWorkWith AS languages_wanted,
       trim(Industry, ' ') AS industry, 'stackoverflow' AS source
FROM survey_responses WHERE ResponseId IS NOT NULL
"""

# Parsed topic messages: six text fields, messages without an id dropped.
PARSED_EVENTS = """
SELECT json_extract_string(v, '$.event_id') AS event_id,
       json_extract_string(v, '$.event_type') AS event_type,
       json_extract_string(v, '$.repo_name') AS repo_name,
       json_extract_string(v, '$.actor_login') AS actor_login,
       json_extract_string(v, '$.created_at') AS created_at,
       json_extract_string(v, '$.source') AS source
FROM (SELECT CASE WHEN json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
      FROM event_messages)
WHERE json_extract_string(v, '$.event_id') IS NOT NULL
"""

GOLD_JOBS_BY_LOCATION = f"""
SELECT location, count(*) AS job_count FROM ({SILVER_JOBS}) GROUP BY location
"""

GOLD_SALARY_BY_CATEGORY = f"""
SELECT category, count(*) AS job_count, avg(salary_min) AS avg_salary_min,
       avg(salary_max) AS avg_salary_max, min(salary_min) AS min_salary,
       max(salary_max) AS max_salary
FROM ({SILVER_JOBS}) WHERE salary_min IS NOT NULL GROUP BY category
"""

GOLD_LANGUAGE_POPULARITY = f"""
SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars, max(stars) AS max_stars
FROM ({SILVER_REPOSITORIES}) GROUP BY language
"""

GOLD_SALARY_BY_COUNTRY = f"""
SELECT country, count(*) AS developer_count, avg(salary_yearly) AS avg_salary_yearly
FROM ({SILVER_SURVEY}) WHERE salary_yearly IS NOT NULL GROUP BY country
"""


def _dimension(name: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {name}) AS INTEGER) AS {name}_id, {name} AS {name}_name
FROM (SELECT DISTINCT {name} FROM ({SILVER_JOBS}) WHERE {name} IS NOT NULL)
"""


DIM_COMPANY = _dimension("company")
DIM_LOCATION = _dimension("location")
DIM_SOURCE = _dimension("source")
DIM_CATEGORY = _dimension("category")

# The fact: ids by all silver columns (nulls first), names swapped for dimension ids.
FACT_JOBS = f"""
WITH s AS ({SILVER_JOBS}),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY job_title ASC NULLS FIRST,
        company ASC NULLS FIRST, location ASC NULLS FIRST, salary_min ASC NULLS FIRST,
        salary_max ASC NULLS FIRST, category ASC NULLS FIRST, contract_type ASC NULLS FIRST,
        contract_time ASC NULLS FIRST, created_at ASC NULLS FIRST, source ASC NULLS FIRST)
        AS INTEGER) AS job_id FROM s)
SELECT n.job_id, n.job_title, c.company_id, l.location_id, so.source_id, ca.category_id,
       n.salary_min, n.salary_max, n.contract_type, n.contract_time,
       strftime(n.created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at
FROM n
LEFT JOIN ({DIM_COMPANY}) c ON n.company = c.company_name
LEFT JOIN ({DIM_LOCATION}) l ON n.location = l.location_name
LEFT JOIN ({DIM_SOURCE}) so ON n.source = so.source_name
LEFT JOIN ({DIM_CATEGORY}) ca ON n.category = ca.category_name
"""

TOP_REPOS_PER_LANGUAGE = f"""
SELECT language, CAST(rank AS INTEGER) AS rank, repository_id, repository_name, full_name, stars
FROM (SELECT *, row_number() OVER (PARTITION BY language ORDER BY stars DESC,
                                   repository_id ASC) AS rank
      FROM ({SILVER_REPOSITORIES})
      WHERE language IN ('python', 'java', 'javascript', 'typescript', 'go', 'scala', 'rust',
                         'kotlin', 'c#', 'php', 'swift', 'dart') AND stars > 10)
WHERE rank <= 1000
"""

EVENT_TYPE_COUNTS = f"""
SELECT event_type, count(*) AS event_count FROM ({PARSED_EVENTS}) GROUP BY event_type
"""

REPO_ACTIVITY = f"""
SELECT repo_name, count(*) AS event_count FROM ({PARSED_EVENTS}) GROUP BY repo_name
"""

FIRST_HUNDRED_EVENTS = f"""
SELECT * FROM ({PARSED_EVENTS})
ORDER BY event_id ASC NULLS LAST, event_type ASC NULLS LAST, repo_name ASC NULLS LAST,
         actor_login ASC NULLS LAST, created_at ASC NULLS LAST, source ASC NULLS LAST
LIMIT 100
"""

FLATTENED_POSTINGS = """
SELECT id, title, description, company.display_name AS company_display_name,
       location.display_name AS location_display_name,
       CAST(to_json(location.area) AS VARCHAR) AS location_area,
       category.label AS category_label, category.tag AS category_tag, salary_min, salary_max,
       salary_is_predicted, contract_type, contract_time, created, redirect_url, latitude,
       longitude, search_country, search_query, collection_date
FROM job_postings
"""


# Numbered silver postings, the common base of the fact and its read-back.
_NUMBERED_JOBS = f"""
SELECT *, CAST(row_number() OVER (ORDER BY job_title ASC NULLS FIRST,
        company ASC NULLS FIRST, location ASC NULLS FIRST, salary_min ASC NULLS FIRST,
        salary_max ASC NULLS FIRST, category ASC NULLS FIRST, contract_type ASC NULLS FIRST,
        contract_time ASC NULLS FIRST, created_at ASC NULLS FIRST, source ASC NULLS FIRST)
        AS INTEGER) AS job_id
FROM ({SILVER_JOBS})
"""

JOBS_DENORMALIZED = f"""
SELECT job_id, job_title, company, location, source, category, salary_min, salary_max,
       contract_type, contract_time, strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at
FROM ({_NUMBERED_JOBS})
"""

FIRST_TEN_JOBS = f"SELECT * FROM ({JOBS_DENORMALIZED}) ORDER BY job_id LIMIT 10"

# Every record of the successful, parseable pages, with its 1-based position.
_PAGE_ITEMS = """
SELECT page_id, source, search_country, search_query, search_language, collection_date,
       unnest(items) AS item, generate_subscripts(items, 1) AS position
FROM (SELECT *, CAST(json_extract(body, CASE WHEN source = 'postings' THEN '$.results'
                                             ELSE '$.items' END) AS JSON[]) AS items
      FROM raw_pages
      WHERE status = 200 AND source IN ('postings', 'repositories') AND json_valid(body)
        AND json_type(body) = 'OBJECT'
        AND json_type(json_extract(body, CASE WHEN source = 'postings' THEN '$.results'
                                              ELSE '$.items' END)) = 'ARRAY')
"""

PAGE_RECORDS = f"""
SELECT page_id, source, CAST(position AS INTEGER) AS position,
       json_extract_string(item, '$.id') AS record_id
FROM ({_PAGE_ITEMS})
"""

COLLECTED_POSTINGS = f"""
SELECT json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.title') AS title,
       json_extract_string(item, '$.description') AS description,
       json_extract_string(item, '$.company.display_name') AS company_display_name,
       json_extract_string(item, '$.location.display_name') AS location_display_name,
       json_extract_string(item, '$.category.label') AS category_label,
       TRY_CAST(json_extract_string(item, '$.salary_min') AS DOUBLE) AS salary_min,
       TRY_CAST(json_extract_string(item, '$.salary_max') AS DOUBLE) AS salary_max,
       json_extract_string(item, '$.contract_type') AS contract_type,
       json_extract_string(item, '$.created') AS created,
       search_country, search_query, collection_date
FROM ({_PAGE_ITEMS}) WHERE source = 'postings'
"""

COLLECTED_REPOSITORIES = f"""
SELECT TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.full_name') AS full_name,
       json_extract_string(item, '$.owner.login') AS owner_login,
       json_extract_string(item, '$.language') AS language,
       TRY_CAST(json_extract_string(item, '$.stargazers_count') AS BIGINT) AS stargazers_count,
       TRY_CAST(json_extract_string(item, '$.forks_count') AS BIGINT) AS forks_count,
       TRY_CAST(json_extract_string(item, '$.open_issues_count') AS BIGINT) AS open_issues_count,
       json_extract_string(item, '$.created_at') AS created_at,
       json_extract_string(item, '$.updated_at') AS updated_at,
       json_extract_string(item, '$.pushed_at') AS pushed_at,
       json_extract_string(item, '$.html_url') AS html_url, search_language, collection_date
FROM ({_PAGE_ITEMS}) WHERE source = 'repositories'
"""

INGEST_MANIFEST = """
SELECT source, collection_date,
       CASE WHEN source = 'repositories' THEN search_language END AS search_language,
       coalesce(list_sort(list_distinct(array_agg(search_country) FILTER (
           WHERE search_country IS NOT NULL AND source = 'postings'))), []) AS countries,
       coalesce(list_sort(list_distinct(array_agg(search_query) FILTER (
           WHERE search_query IS NOT NULL AND source = 'postings'))), []) AS queries,
       count(*) AS pages_requested,
       CAST(sum(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(json_extract(body, CASE WHEN source = 'postings'
                          THEN '$.results' ELSE '$.items' END)) = 'ARRAY'
                THEN json_array_length(json_extract(body, CASE WHEN source = 'postings'
                          THEN '$.results' ELSE '$.items' END))
                ELSE 0 END) AS BIGINT) AS total_records
FROM raw_pages GROUP BY 1, 2, 3
"""

PUBLISHED_MESSAGES = """
SELECT id AS event_id, type AS event_type, repo.name AS repo_name, actor.login AS actor_login,
       created_at,
       strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(polled_at AT TIME ZONE 'UTC') % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(polled_at AT TIME ZONE 'UTC') % 1000000
                                       AS VARCHAR), 6, '0') END AS collected_at
FROM api_events
"""

CSV_ROUND_TRIP = """
SELECT nullif(id, '') AS id, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(company.display_name, '') AS company_display_name,
       nullif(salary_min, '') AS salary_min, nullif(created, '') AS created
FROM job_postings
"""

SURVEY_AS_DELIVERED = "SELECT * FROM survey_responses"

DAY_ARCHIVE_AFTER_REWRITE = """
SELECT collection_date, count(*) AS row_count
FROM job_postings, (SELECT max(collection_date) AS latest FROM job_postings)
WHERE collection_date <> latest OR right(id, 1) IN ('0', '2', '4', '6', '8')
GROUP BY collection_date
"""

REPEATED_COMPANY_KEYS = f"""
SELECT 'dim_company' AS table_name, 'company_id' AS key_column,
       CAST(company_id AS VARCHAR) AS key_value, CAST(2 AS BIGINT) AS row_count
FROM ({DIM_COMPANY}) WHERE company_id % 10 = 0
UNION ALL
SELECT 'dim_company', 'company_name', company_name, CAST(2 AS BIGINT)
FROM ({DIM_COMPANY}) WHERE company_id % 10 = 0
"""

DANGLING_COMPANY_IDS = f"""
SELECT job_id, company_id FROM ({FACT_JOBS}) WHERE company_id % 10 = 0
"""

SILVER_ROW_COUNTS = f"""
SELECT 'silver_jobs' AS "table", CAST(count(*) AS BIGINT) AS row_count FROM ({SILVER_JOBS})
UNION ALL SELECT 'silver_repositories', count(*) FROM ({SILVER_REPOSITORIES})
UNION ALL SELECT 'silver_survey', count(*) FROM ({SILVER_SURVEY})
"""

GOLD_ROW_COUNTS = f"""
SELECT 'jobs_by_location' AS "table", CAST(count(*) AS BIGINT) AS row_count
FROM ({GOLD_JOBS_BY_LOCATION})
UNION ALL SELECT 'salary_by_category', count(*) FROM ({GOLD_SALARY_BY_CATEGORY})
UNION ALL SELECT 'github_language_popularity', count(*) FROM ({GOLD_LANGUAGE_POPULARITY})
UNION ALL SELECT 'developer_salary_by_country', count(*) FROM ({GOLD_SALARY_BY_COUNTRY})
"""

PUBLISHED_GOLD_COUNTS = f"""
SELECT 'gold_' || "table" AS table_name, row_count FROM ({GOLD_ROW_COUNTS})
WHERE "table" IN ('jobs_by_location', 'salary_by_category')
UNION ALL SELECT 'gold_github_language_popularity', row_count FROM ({GOLD_ROW_COUNTS})
WHERE "table" = 'github_language_popularity'
UNION ALL SELECT 'gold_developer_salary_by_country', row_count FROM ({GOLD_ROW_COUNTS})
WHERE "table" = 'developer_salary_by_country'
"""

WAREHOUSE_ROW_COUNTS = f"""
SELECT 'dim_company' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({DIM_COMPANY})
UNION ALL SELECT 'dim_location', count(*) FROM ({DIM_LOCATION})
UNION ALL SELECT 'dim_source', count(*) FROM ({DIM_SOURCE})
UNION ALL SELECT 'dim_category', count(*) FROM ({DIM_CATEGORY})
UNION ALL SELECT 'fact_jobs', count(*) FROM ({SILVER_JOBS})
UNION ALL {PUBLISHED_GOLD_COUNTS}
"""

# The twelve warehouse tables as declared, all empty.
EMPTY_WAREHOUSE = """
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type,
       CAST(0 AS BIGINT) AS row_count
FROM (VALUES
  ('dim_company', 'company_id', 1, 'IntegerType'), ('dim_company', 'company_name', 2, 'StringType'),
  ('dim_location', 'location_id', 1, 'IntegerType'),
  ('dim_location', 'location_name', 2, 'StringType'),
  ('dim_source', 'source_id', 1, 'IntegerType'), ('dim_source', 'source_name', 2, 'StringType'),
  ('dim_category', 'category_id', 1, 'IntegerType'),
  ('dim_category', 'category_name', 2, 'StringType'),
  ('fact_jobs', 'job_id', 1, 'IntegerType'), ('fact_jobs', 'job_title', 2, 'StringType'),
  ('fact_jobs', 'company_id', 3, 'IntegerType'), ('fact_jobs', 'location_id', 4, 'IntegerType'),
  ('fact_jobs', 'source_id', 5, 'IntegerType'), ('fact_jobs', 'category_id', 6, 'IntegerType'),
  ('fact_jobs', 'salary_min', 7, 'DoubleType'), ('fact_jobs', 'salary_max', 8, 'DoubleType'),
  ('fact_jobs', 'contract_type', 9, 'StringType'),
  ('fact_jobs', 'contract_time', 10, 'StringType'),
  ('fact_jobs', 'created_at', 11, 'StringType'),
  ('gold_jobs_by_location', 'location', 1, 'StringType'),
  ('gold_jobs_by_location', 'job_count', 2, 'IntegerType'),
  ('gold_salary_by_category', 'category', 1, 'StringType'),
  ('gold_salary_by_category', 'job_count', 2, 'IntegerType'),
  ('gold_salary_by_category', 'avg_salary_min', 3, 'DoubleType'),
  ('gold_salary_by_category', 'avg_salary_max', 4, 'DoubleType'),
  ('gold_salary_by_category', 'min_salary', 5, 'DoubleType'),
  ('gold_salary_by_category', 'max_salary', 6, 'DoubleType'),
  ('gold_github_language_popularity', 'language', 1, 'StringType'),
  ('gold_github_language_popularity', 'repo_count', 2, 'IntegerType'),
  ('gold_github_language_popularity', 'avg_stars', 3, 'DoubleType'),
  ('gold_github_language_popularity', 'max_stars', 4, 'IntegerType'),
  ('gold_developer_salary_by_country', 'country', 1, 'StringType'),
  ('gold_developer_salary_by_country', 'developer_count', 2, 'IntegerType'),
  ('gold_developer_salary_by_country', 'avg_salary_yearly', 3, 'DoubleType'),
  ('github_events_stream', 'event_id', 1, 'StringType'),
  ('github_events_stream', 'event_type', 2, 'StringType'),
  ('github_events_stream', 'repo_name', 3, 'StringType'),
  ('github_events_stream', 'actor_login', 4, 'StringType'),
  ('github_events_stream', 'created_at', 5, 'StringType'),
  ('github_events_stream', 'source', 6, 'StringType'),
  ('github_event_type_stats', 'event_type', 1, 'StringType'),
  ('github_event_type_stats', 'event_count', 2, 'IntegerType'),
  ('github_repo_activity', 'repo_name', 1, 'StringType'),
  ('github_repo_activity', 'event_count', 2, 'IntegerType')
) AS t(table_name, column_name, position, data_type)
"""

STREAM_SINK_SIZES = f"""
SELECT 'silver_events' AS sink, CAST(count(*) AS BIGINT) AS row_count FROM ({PARSED_EVENTS})
UNION ALL SELECT 'github_events_stream', count(*) FROM ({PARSED_EVENTS})
UNION ALL SELECT 'github_event_type_stats', count(*) FROM ({EVENT_TYPE_COUNTS})
UNION ALL SELECT 'github_repo_activity', count(*) FROM ({REPO_ACTIVITY})
"""

BOTH_EVENT_COUNTS = f"""
SELECT 'github_event_type_stats' AS table_name, event_type AS group_value,
       CAST(event_count AS INTEGER) AS event_count FROM ({EVENT_TYPE_COUNTS})
UNION ALL
SELECT 'github_repo_activity', repo_name, CAST(event_count AS INTEGER) FROM ({REPO_ACTIVITY})
"""


LANGUAGE_DEMAND = f"""
WITH s AS ({SILVER_SURVEY}),
u AS (SELECT DISTINCT developer_row, trim(tok, ' ') AS language
      FROM (SELECT row_number() OVER () AS developer_row,
                   unnest(string_split(coalesce(languages_used, ''), ';')) AS tok FROM s)),
w AS (SELECT DISTINCT developer_row, trim(tok, ' ') AS language
      FROM (SELECT row_number() OVER () AS developer_row,
                   unnest(string_split(coalesce(languages_wanted, ''), ';')) AS tok FROM s)),
both_sides AS (SELECT language, 1 AS u, 0 AS w FROM u UNION ALL
               SELECT language, 0, 1 FROM w)
SELECT language, CAST(sum(u) AS BIGINT) AS developers_using,
       CAST(sum(w) AS BIGINT) AS developers_wanting
FROM both_sides WHERE language <> '' AND language <> 'NA' GROUP BY language
"""

SALARY_BY_CONTRACT = f"""
SELECT contract_type, contract_time, count(*) AS job_count, avg(salary_min) AS avg_salary_min,
       avg(salary_max) AS avg_salary_max
FROM ({SILVER_JOBS}) WHERE salary_min IS NOT NULL GROUP BY contract_type, contract_time
"""


REMOTE_WORK_BY_COUNTRY = f"""
SELECT country, remote_work, count(*) AS developer_count
FROM ({SILVER_SURVEY}) GROUP BY country, remote_work
"""

POSTINGS_BY_SEARCH = """
SELECT search_country, search_query, count(*) AS postings, count(DISTINCT id) AS distinct_adverts,
       count(CASE WHEN TRY_CAST(salary_min AS DOUBLE) IS NOT NULL
                   AND NOT isnan(TRY_CAST(salary_min AS DOUBLE)) THEN 1 END) AS with_salary
FROM job_postings GROUP BY search_country, search_query
"""

TOP_HIRING_COMPANIES = f"""
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, company ASC) AS INTEGER) AS rank,
       company, job_count
FROM (SELECT company, count(*) AS job_count FROM ({SILVER_JOBS})
      WHERE company IS NOT NULL GROUP BY company)
ORDER BY job_count DESC, company ASC LIMIT 20
"""


COLLECTION_DAYS = """
WITH p AS (SELECT collection_date, count(*) AS n, count(DISTINCT id) AS d
           FROM job_postings GROUP BY collection_date),
     r AS (SELECT collection_date, count(*) AS n, count(DISTINCT id) AS d
           FROM repositories GROUP BY collection_date)
SELECT coalesce(p.collection_date, r.collection_date) AS collection_date,
       CAST(coalesce(p.n, 0) AS BIGINT) AS postings_rows,
       CAST(coalesce(p.d, 0) AS BIGINT) AS distinct_postings,
       CAST(coalesce(r.n, 0) AS BIGINT) AS repositories_rows,
       CAST(coalesce(r.d, 0) AS BIGINT) AS distinct_repositories
FROM p FULL OUTER JOIN r ON p.collection_date = r.collection_date
"""

# Developers per pair of languages: left behind, and taken up instead.
LANGUAGE_MOVES = """
WITH s AS (SELECT DISTINCT ON (ResponseId) ResponseId AS d,
                  string_split(translate(LanguageHaveWorkedWith, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ';') AS u,
                  string_split(translate(LanguageWantToWorkWith, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ';') AS w
           FROM survey_responses),
used AS (SELECT DISTINCT d, trim(l, ' ') AS l FROM (SELECT d, unnest(u) AS l FROM s) WHERE trim(l, ' ') NOT IN ('', 'na')),
wanted AS (SELECT DISTINCT d, trim(l, ' ') AS l FROM (SELECT d, unnest(w) AS l FROM s) WHERE trim(l, ' ') NOT IN ('', 'na')),
gone AS (SELECT * FROM used EXCEPT SELECT * FROM wanted),
fresh AS (SELECT * FROM wanted EXCEPT SELECT * FROM used)
SELECT g.l AS from_language, f.l AS to_language, count(*) AS developer_count,
       count(*) / (SELECT count(*) FROM used WHERE used.l = g.l) AS user_share
FROM gone g JOIN fresh f ON g.d = f.d GROUP BY g.l, f.l
"""

# Offered and earned pay in US dollars; the survey's conversions give the rates.
ADVERTISED_AND_EARNED_PAY = """
WITH c(search_country, currency, country) AS (VALUES
  ('fr', 'EUR', 'France'), ('gb', 'GBP', 'United Kingdom of Great Britain and Northern Ireland'), ('de', 'EUR', 'Germany'),
  ('nl', 'EUR', 'Netherlands'), ('be', 'EUR', 'Belgium'), ('us', 'USD', 'United States of America')),
p AS (SELECT *, CompTotal > 0 AND CompTotal < 'inf'::DOUBLE AS own_ok,
             ConvertedCompYearly > 0 AND ConvertedCompYearly < 'inf'::DOUBLE AS usd_ok FROM survey_pay),
a AS (SELECT search_country, id, max(TRY_CAST(salary_min AS DOUBLE)) AS salary FROM job_postings
      WHERE TRY_CAST(salary_min AS DOUBLE) > 0 AND TRY_CAST(salary_min AS DOUBLE) < 'inf'::DOUBLE
        AND salary_is_predicted IS DISTINCT FROM '1' GROUP BY search_country, id),
r AS (SELECT c.*, (SELECT sum(ConvertedCompYearly) / sum(CompTotal) FROM p WHERE p.Currency = c.currency AND own_ok AND usd_ok) AS rate FROM c)
SELECT search_country, rate AS usd_rate, (SELECT count(*) FROM a WHERE a.search_country = r.search_country) AS advert_count,
       (SELECT avg(salary) FROM a WHERE a.search_country = r.search_country) * rate AS advert_pay,
       (SELECT count(*) FROM p WHERE trim(p.Country, ' ') = r.country AND usd_ok) AS developer_count,
       (SELECT avg(ConvertedCompYearly) FROM p WHERE trim(p.Country, ' ') = r.country AND usd_ok) AS developer_pay
FROM r
"""


def _int_counts(sql: str, count: str) -> str:
    cols = "* REPLACE (CAST(" + count + " AS INTEGER) AS " + count + ")"
    return f"SELECT {cols} FROM ({sql})"


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {
        "clean_jobs": SILVER_JOBS,
        "clean_repositories": SILVER_REPOSITORIES,
        "clean_survey": SILVER_SURVEY,
        "gold_jobs_by_location": GOLD_JOBS_BY_LOCATION,
        "gold_salary_by_category": GOLD_SALARY_BY_CATEGORY,
        "gold_language_popularity": GOLD_LANGUAGE_POPULARITY,
        "gold_salary_by_country": GOLD_SALARY_BY_COUNTRY,
        "rank_locations": _int_counts(GOLD_JOBS_BY_LOCATION, "job_count"),
        "rank_categories": _int_counts(GOLD_SALARY_BY_CATEGORY, "job_count"),
        "rank_languages": _int_counts(GOLD_LANGUAGE_POPULARITY, "repo_count"),
        "rank_countries": _int_counts(GOLD_SALARY_BY_COUNTRY, "developer_count"),
        "dim_company": DIM_COMPANY,
        "dim_location": DIM_LOCATION,
        "dim_source": DIM_SOURCE,
        "dim_category": DIM_CATEGORY,
        "list_companies": DIM_COMPANY,
        "list_locations": DIM_LOCATION,
        "list_sources": DIM_SOURCE,
        "list_categories": DIM_CATEGORY,
        "fact_jobs": FACT_JOBS,
        "top_repos_per_language": TOP_REPOS_PER_LANGUAGE,
        "parse_event_messages": PARSED_EVENTS,
        "archive_event_stream": PARSED_EVENTS,
        "store_events_per_batch": PARSED_EVENTS,
        "stream_event_type_counts": EVENT_TYPE_COUNTS,
        "stream_repo_activity": REPO_ACTIVITY,
        "rank_event_types": _int_counts(EVENT_TYPE_COUNTS, "event_count"),
        "rank_active_repos": _int_counts(REPO_ACTIVITY, "event_count"),
        "list_events": FIRST_HUNDRED_EVENTS,
        "flatten_records": FLATTENED_POSTINGS,
        "jobs_denormalized": JOBS_DENORMALIZED,
        "list_jobs": FIRST_TEN_JOBS,
        "unnest_pages": PAGE_RECORDS,
        "collect_postings": COLLECTED_POSTINGS,
        "collect_repositories": COLLECTED_REPOSITORIES,
        "ingest_manifest": INGEST_MANIFEST,
        "publish_events": PUBLISHED_MESSAGES,
        "bronze_csv_round_trip": CSV_ROUND_TRIP,
        "load_survey_file": SURVEY_AS_DELIVERED,
        "bronze_to_silver": SILVER_ROW_COUNTS,
        "build_gold": GOLD_ROW_COUNTS,
        "publish_gold": PUBLISHED_GOLD_COUNTS,
        "load_warehouse": WAREHOUSE_ROW_COUNTS,
        "warehouse_reset": EMPTY_WAREHOUSE,
        "stream_github_events": STREAM_SINK_SIZES,
        "snapshot_event_counts": BOTH_EVENT_COUNTS,
        "rebuild_event_counts": BOTH_EVENT_COUNTS,
        "restart_event_counts": EVENT_TYPE_COUNTS,
        "rewrite_collection_day": DAY_ARCHIVE_AFTER_REWRITE,
        "unique_violations": REPEATED_COMPANY_KEYS,
        "foreign_key_violations": DANGLING_COMPANY_IDS,
        "language_demand": LANGUAGE_DEMAND,
        "salary_by_contract": SALARY_BY_CONTRACT,
        "remote_work_by_country": REMOTE_WORK_BY_COUNTRY,
        "postings_by_search": POSTINGS_BY_SEARCH,
        "top_hiring_companies": TOP_HIRING_COMPANIES,
        "collection_days": COLLECTION_DAYS,
        "language_moves": LANGUAGE_MOVES,
        "advertised_and_earned_pay": ADVERTISED_AND_EARNED_PAY,
    }
