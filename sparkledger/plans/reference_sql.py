"""Reference SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each statement reads the tables as views under their own names and is an
independent formulation of the query's rules: dates through ``strptime``,
amounts through decimal casts, newest rows through ``row_number``.  The test
suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

# Date formats the bank mappings use; DuckDB needs each format as a constant.
BANK_DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y%m%d")


def _strptime_by_format(text: str, fmt: str) -> str:
    cases = " ".join(f"WHEN '{f}' THEN try_strptime({text}, '{f}')" for f in BANK_DATE_FORMATS)
    return f"CAST(CASE {fmt} {cases} END AS DATE)"

# Typed snapshot rows: ISO dates, finite decimal amounts (thousands commas
# removed), unreadable rows kept apart.
_TYPED_SNAPSHOTS = r"""
snap_lines AS (SELECT DISTINCT file_path, line_no, date, amount, account_name FROM snapshot_lines),
snap_trimmed AS (
  SELECT file_path, line_no, date AS date_text, amount AS amount_text, account_name,
         NULLIF(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') AS d,
         replace(NULLIF(regexp_replace(amount, '^\s+|\s+$', '', 'g'), ''), ',', '') AS a
  FROM snap_lines),
snap_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS dv,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(a AS DECIMAL(18,2)) END AS av
  FROM snap_trimmed),
typed AS (
  SELECT file_path, line_no, dv AS date, av AS amount, account_name FROM snap_parsed
  WHERE (d IS NULL OR dv IS NOT NULL) AND (a IS NULL OR av IS NOT NULL)),
paths AS (
  SELECT line_no, entry,
         NULLIF(regexp_replace(regexp_replace(entry, '^[ \t]+|[ \t]+$', '', 'g'), '^[.]/', ''), '')
           AS path
  FROM balance_manifest),
newest AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY file_path
                                   ORDER BY date DESC NULLS LAST, line_no DESC) AS rn
    FROM typed t) WHERE rn = 1),
report_rows AS (
  SELECT p.line_no AS manifest_line, n.account_name, n.amount, n.date
  FROM paths p JOIN snapshot_files f ON f.file_path = p.path JOIN newest n ON n.file_path = p.path),
report_totals AS (
  SELECT *, CASE WHEN amount IS NOT NULL THEN CAST(
           sum(amount) OVER (ORDER BY manifest_line ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2))
           END AS total
  FROM report_rows),
report AS (
  SELECT t.manifest_line, t.account_name, t.amount, t.date, t.total, c.account_type
  FROM report_totals t LEFT JOIN account_categories c ON c.account_name = t.account_name)
"""

SNAPSHOT_ROWS_TYPED = "WITH" + _TYPED_SNAPSHOTS + "SELECT * FROM typed"

SNAPSHOT_REJECT_ROWS = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT file_path, line_no, date_text AS date, amount_text AS amount,
       CASE WHEN d IS NOT NULL AND dv IS NULL THEN 'date' ELSE 'amount' END AS reason
FROM snap_parsed
WHERE NOT ((d IS NULL OR dv IS NOT NULL) AND (a IS NULL OR av IS NOT NULL))
"""

LATEST_SNAPSHOT_PER_FILE = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT file_path, line_no, date, amount, account_name FROM newest
WHERE file_path IN (SELECT file_path FROM snapshot_files)
"""

MANIFEST_ENTRIES = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT p.line_no, p.entry, p.path,
       CASE WHEN p.path IS NULL THEN 'blank'
            WHEN NOT EXISTS (SELECT 1 FROM snapshot_files f WHERE f.file_path = p.path) THEN 'missing'
            WHEN NOT EXISTS (SELECT 1 FROM typed t WHERE t.file_path = p.path) THEN 'empty'
            ELSE 'ok' END AS status
FROM paths p
"""

BALANCE_REPORT = "WITH" + _TYPED_SNAPSHOTS + "SELECT * FROM report"

BALANCE_SUBTOTALS = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT account_type, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       min(manifest_line) AS first_line
FROM report GROUP BY account_type
"""

DISPLAY_BALANCE_REPORT = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT manifest_line, coalesce(account_name, '') AS account_name,
       coalesce('$' || format('{:,.2f}', CAST(amount AS DOUBLE)), '') AS amount,
       coalesce(strftime(date, '%Y-%m-%d'), '') AS date,
       coalesce('$' || format('{:,.2f}', CAST(total AS DOUBLE)), '') AS total,
       coalesce(account_type, '') AS account_type
FROM report
"""

CATEGORY_COVERAGE_AUDIT = "WITH" + _TYPED_SNAPSHOTS + r"""
, accts AS (SELECT DISTINCT account_name FROM report_rows WHERE account_name IS NOT NULL)
SELECT a.account_name, count(c.account_name) AS n_rows, count(DISTINCT c.account_type) AS n_types
FROM accts a LEFT JOIN account_categories c ON c.account_name = a.account_name
GROUP BY a.account_name
"""

MANIFEST_REPEATED_FILES = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT path, count(*) AS n_lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM paths WHERE path IN (SELECT file_path FROM snapshot_files)
GROUP BY path HAVING count(*) >= 2
"""

UNLISTED_SNAPSHOT_FILES = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT file_path, size_bytes, modified_at FROM snapshot_files
WHERE file_path NOT IN (SELECT path FROM paths WHERE path IS NOT NULL)
"""

LATEST_BALANCE_PER_ACCOUNT = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT account_name, date, amount, file_path, line_no FROM (
  SELECT t.*, row_number() OVER (PARTITION BY account_name
                                 ORDER BY date DESC, file_path DESC, line_no DESC) AS rn
  FROM typed t
  WHERE file_path IN (SELECT file_path FROM snapshot_files)
    AND account_name IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_NAME_CHANGES = "WITH" + _TYPED_SNAPSHOTS + r"""
SELECT file_path, count(DISTINCT account_name) AS n_names,
       list_sort(list(DISTINCT account_name)) AS names
FROM typed WHERE account_name IS NOT NULL
GROUP BY file_path HAVING count(DISTINCT account_name) >= 2
"""

TIED_LATEST_SNAPSHOTS = "WITH" + _TYPED_SNAPSHOTS + r"""
, top_dates AS (SELECT file_path, max(date) AS d FROM typed WHERE date IS NOT NULL GROUP BY file_path)
SELECT t.file_path, m.d AS date, count(*) AS n_rows, max(t.line_no) AS chosen_line,
       count(DISTINCT t.amount) + max(CASE WHEN t.amount IS NULL THEN 1 ELSE 0 END) AS n_amounts
FROM typed t JOIN top_dates m ON t.file_path = m.file_path AND t.date = m.d
GROUP BY t.file_path, m.d HAVING count(*) >= 2
"""

# Statement layouts: where each canonical column sits in a file's header.
_LAYOUTS = r"""
layout_pos AS (
  SELECT f.file_path, f.ledger_name, f.header, f.bank, b.bank IS NOT NULL AS mapped,
    coalesce(list_position(f.header, CASE WHEN b.bank IS NOT NULL THEN
      list_filter(b.columns, lambda e: e.target = 'Date' AND list_contains(f.header, e.source))[1].source
      ELSE 'Date' END), 0) AS dpos,
    coalesce(list_position(f.header, CASE WHEN b.bank IS NOT NULL THEN
      list_filter(b.columns, lambda e: e.target = 'Amount' AND list_contains(f.header, e.source))[1].source
      ELSE 'Amount' END), 0) AS apos,
    coalesce(list_position(f.header, CASE WHEN b.bank IS NOT NULL THEN
      list_filter(b.columns, lambda e: e.target = 'Description' AND list_contains(f.header, e.source))[1].source
      ELSE 'Description' END), 0) AS spos,
    CASE WHEN b.bank IS NOT NULL THEN coalesce(
      list_filter(b.columns, lambda e: e.target = 'Date' AND list_contains(f.header, e.source))[1].format,
      '%Y-%m-%d') ELSE '%Y-%m-%d' END AS date_format
  FROM statement_files f LEFT JOIN bank_formats b ON b.bank = f.bank),
layouts AS (
  SELECT *,
    list_filter([CASE WHEN dpos = 0 THEN 'Date' END, CASE WHEN apos = 0 THEN 'Amount' END,
                 CASE WHEN spos = 0 THEN 'Description' END], lambda x: x IS NOT NULL) AS missing,
    dpos > 0 AND apos > 0 AND spos > 0 AS ok,
    CASE WHEN strpos(regexp_extract(file_path, '[^/]*$'), '.') > 0
         AND regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^.]*$') IN ('csv', 'parquet', 'feather', 'avro')
         THEN regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^.]*$') END AS reader
  FROM layout_pos),
stmt_lines AS (SELECT DISTINCT file_path, line_no, cells FROM statement_lines),
stmt_cells AS (
  SELECT l.file_path, l.line_no, l.cells, y.ledger_name, y.date_format,
         CASE WHEN y.dpos > 0 THEN l.cells[y.dpos] END AS d_cell,
         CASE WHEN y.apos > 0 THEN l.cells[y.apos] END AS a_cell,
         CASE WHEN y.spos > 0 THEN l.cells[y.spos] END AS s_cell
  FROM stmt_lines l JOIN layouts y ON y.file_path = l.file_path WHERE y.ok),
stmt_trimmed AS (
  SELECT *, NULLIF(regexp_replace(d_cell, '^\s+|\s+$', '', 'g'), '') AS d,
         replace(NULLIF(regexp_replace(a_cell, '^\s+|\s+$', '', 'g'), ''), ',', '') AS a,
         CASE WHEN NULLIF(regexp_replace(s_cell, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN s_cell END
           AS description
  FROM stmt_cells),
stmt_parsed AS (
  SELECT *, """ + _strptime_by_format("d", "date_format") + r""" AS dv,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(a AS DECIMAL(18,2)) END AS av
  FROM stmt_trimmed),
mapped AS (
  SELECT file_path, line_no, ledger_name, dv AS date, av AS amount, description FROM stmt_parsed
  WHERE (d IS NULL OR dv IS NOT NULL) AND (a IS NULL OR av IS NOT NULL)),
rejects AS (
  SELECT file_path, line_no,
         CASE WHEN d IS NOT NULL AND dv IS NULL THEN 'date' ELSE 'amount' END AS reason, cells
  FROM stmt_parsed
  WHERE NOT ((d IS NULL OR dv IS NOT NULL) AND (a IS NULL OR av IS NOT NULL))),
existing AS (
  SELECT ledger_name, date, CAST(amount AS DECIMAL(18,2)) AS amount, description FROM ledger_entries),
incoming AS (
  SELECT ledger_name, date, amount, description FROM mapped WHERE file_path LIKE '%.csv'),
import_files AS (
  SELECT ledger_name, count(*) AS nf FROM layouts WHERE ok AND file_path LIKE '%.csv' GROUP BY ledger_name),
existing_counts AS (SELECT ledger_name, count(*) AS ne FROM existing GROUP BY ledger_name),
import_stats AS (
  SELECT coalesce(f.ledger_name, e.ledger_name) AS ledger_name, coalesce(nf, 0) AS nf,
         coalesce(ne, 0) AS ne
  FROM import_files f FULL JOIN existing_counts e ON f.ledger_name = e.ledger_name),
merged AS (
  SELECT i.* FROM incoming i JOIN import_stats s ON s.ledger_name = i.ledger_name
  WHERE s.ne = 0 AND s.nf = 1
  UNION ALL
  SELECT e.* FROM existing e JOIN import_stats s ON s.ledger_name = e.ledger_name WHERE s.nf = 0
  UNION ALL
  SELECT DISTINCT u.* FROM (SELECT * FROM existing UNION ALL SELECT * FROM incoming) u
  JOIN import_stats s ON s.ledger_name = u.ledger_name WHERE s.nf > 0 AND NOT (s.ne = 0 AND s.nf = 1))
"""

REQUIRED_COLUMN_AUDIT = "WITH" + _LAYOUTS + "SELECT file_path, missing, ok FROM layouts"

SOURCE_READER_AUDIT = "WITH" + _LAYOUTS + r"""
SELECT file_path,
       CASE WHEN strpos(regexp_extract(file_path, '[^/]*$'), '.') > 0
            THEN regexp_extract(regexp_extract(file_path, '[^/]*$'), '[^.]*$') END AS extension,
       reader, reader IS NOT NULL AS supported
FROM layouts
"""

BANK_FORMAT_AUDIT = r"""
WITH banks AS (SELECT bank FROM bank_formats UNION SELECT bank FROM statement_files WHERE bank IS NOT NULL)
SELECT b.bank, bf.bank IS NOT NULL AS mapped,
  list_filter(['Date', 'Amount', 'Description'],
              lambda n: NOT list_contains(coalesce(list_transform(bf.columns, lambda e: e.target),
                                                   []::VARCHAR[]), n)) AS missing,
  list_filter(bf.columns, lambda e: e.target = 'Date')[1].format AS date_format,
  (SELECT count(*) FROM statement_files s WHERE s.bank = b.bank) AS n_files
FROM banks b LEFT JOIN bank_formats bf ON bf.bank = b.bank
"""

STATEMENT_ROWS_MAPPED = "WITH" + _LAYOUTS + "SELECT * FROM mapped"

STATEMENT_REJECT_ROWS = "WITH" + _LAYOUTS + "SELECT * FROM rejects"

PARSE_STATEMENT_DATES = "WITH" + _LAYOUTS + r"""
, dated AS (
  SELECT l.file_path, l.line_no, l.cells[y.dpos] AS date_text, y.date_format,
         NULLIF(regexp_replace(l.cells[y.dpos], '^\s+|\s+$', '', 'g'), '') AS d
  FROM stmt_lines l JOIN layouts y ON y.file_path = l.file_path WHERE y.dpos > 0)
SELECT file_path, line_no, date_text, """ + _strptime_by_format("d", "date_format") + r""" AS date,
       d IS NULL OR """ + _strptime_by_format("d", "date_format") + r""" IS NOT NULL AS ok
FROM dated
"""

STATEMENT_EXPORT_CSV = "WITH" + _LAYOUTS + r"""
SELECT file_path, line_no, coalesce(strftime(date, '%Y-%m-%d'), '') AS date,
       coalesce(CAST(amount AS VARCHAR), '') AS amount, coalesce(description, '') AS description
FROM mapped
"""

DATE_RANGE_PER_SOURCE = "WITH" + _LAYOUTS + r"""
SELECT y.file_path, strftime(min(m.date), '%Y-%m-%d') AS date_min,
       strftime(max(m.date), '%Y-%m-%d') AS date_max, count(m.file_path) AS n_rows
FROM layouts y LEFT JOIN mapped m ON m.file_path = y.file_path
WHERE y.ok GROUP BY y.file_path
"""

STATEMENT_FILE_AUDIT = "WITH" + _LAYOUTS + r"""
, per_line AS (SELECT file_path, line_no, count(*) AS copies, min(len(cells)) AS ncells
               FROM statement_lines GROUP BY file_path, line_no),
rej AS (SELECT file_path, count(*) AS n FROM rejects GROUP BY file_path)
SELECT y.file_path, y.reader, y.missing, count(p.line_no) AS n_lines,
       coalesce(sum(p.copies), 0) AS n_delivered,
       CASE WHEN y.ok THEN coalesce(max(r.n), 0) END AS n_rejected,
       coalesce(sum(CASE WHEN p.ncells < len(y.header) THEN 1 ELSE 0 END), 0) AS n_short
FROM layouts y LEFT JOIN per_line p ON p.file_path = y.file_path
LEFT JOIN rej r ON r.file_path = y.file_path
GROUP BY y.file_path, y.reader, y.missing, y.ok
"""

LEDGER_DUPLICATE_ROWS = r"""
SELECT ledger_name, date, CAST(amount AS DECIMAL(18,2)) AS amount, description, count(*) AS n
FROM ledger_entries
GROUP BY ledger_name, date, CAST(amount AS DECIMAL(18,2)), description HAVING count(*) >= 2
"""

IMPORT_NEW_ROWS = "WITH" + _LAYOUTS + r"""
SELECT DISTINCT i.* FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM existing e
                  WHERE e.ledger_name = i.ledger_name AND e.date IS NOT DISTINCT FROM i.date
                    AND e.amount IS NOT DISTINCT FROM i.amount
                    AND e.description IS NOT DISTINCT FROM i.description)
"""

LEDGER_IMPORT = "WITH" + _LAYOUTS + "SELECT * FROM merged"

LEDGER_IMPORT_COUNTS = "WITH" + _LAYOUTS + r"""
, after AS (SELECT ledger_name, count(*) AS n FROM merged GROUP BY ledger_name),
imp AS (SELECT ledger_name, count(*) AS n FROM incoming GROUP BY ledger_name)
SELECT s.ledger_name, s.ne AS n_before, s.nf AS n_files, coalesce(imp.n, 0) AS n_imported,
       coalesce(after.n, 0) AS n_after
FROM import_stats s LEFT JOIN imp ON imp.ledger_name = s.ledger_name
LEFT JOIN after ON after.ledger_name = s.ledger_name
"""

STREAMING_LEDGER_IMPORT = "WITH" + _LAYOUTS + r"""
SELECT DISTINCT * FROM (SELECT * FROM existing UNION ALL SELECT * FROM incoming)
"""

PROFILE_PER_LEDGER = r"""
WITH s AS (
  SELECT ledger_name, min(date) AS dmin, max(date) AS dmax, count(amount) AS n,
         count(*) - count(amount) AS n_null, avg(amount) AS mean, stddev_samp(amount) AS sd,
         min(amount) AS mn, max(amount) AS mx,
         list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)) AS vals,
         count(description) AS n_desc, count(*) - count(description) AS n_desc_null
  FROM ledger_entries GROUP BY ledger_name)
SELECT ledger_name, strftime(dmin, '%Y-%m-%d') AS date_min, strftime(dmax, '%Y-%m-%d') AS date_max,
       n, n_null, mean, sd, mn AS min,
       vals[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25,
       vals[CAST(floor((n - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS q50,
       vals[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75,
       mx AS max, n_desc, n_desc_null
FROM s
"""

# Default pattern of the glob listing: four folder levels below exports/, CSV files.
GLOB_SOURCES = r"""
SELECT file_path FROM statement_files
WHERE regexp_full_match(file_path, 'exports/[^/]*/[^/]*/[^/]*/[^/]*[.]csv')
"""

MONTHLY_BALANCE_HISTORY = "WITH" + _TYPED_SNAPSHOTS + """,
listed AS (SELECT p.line_no AS manifest_line, p.path FROM paths p WHERE p.path IN (SELECT file_path FROM snapshot_files)),
dated AS (SELECT * FROM typed WHERE date IS NOT NULL AND file_path IN (SELECT path FROM listed)),
months AS (SELECT DISTINCT last_day(date) AS month_end FROM dated),
picked AS (
  SELECT m.month_end, l.manifest_line, d.account_name, d.amount
  FROM months m JOIN dated d ON d.date <= m.month_end JOIN listed l ON l.path = d.file_path
  QUALIFY row_number() OVER (PARTITION BY m.month_end, l.manifest_line ORDER BY d.date DESC, d.line_no DESC) = 1)
SELECT month_end, c.account_type, coalesce(sum(amount), 0) AS amount, count(*) AS n_rows
FROM picked p LEFT JOIN account_categories c ON c.account_name = p.account_name
GROUP BY ALL
"""

BALANCE_RECONCILIATION = "WITH" + _TYPED_SNAPSHOTS + """,
daily_balance AS (
  SELECT file_path, date, amount, regexp_replace(file_path, '[.]csv$', '') AS ledger_name FROM typed
  WHERE date IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_path, date ORDER BY line_no DESC) = 1),
periods AS (
  SELECT file_path, ledger_name, lag(date) OVER w AS date_from, date AS date_to, amount - lag(amount) OVER w AS balance_change
  FROM daily_balance WHERE ledger_name IN (SELECT ledger_name FROM ledger_entries)
  WINDOW w AS (PARTITION BY file_path ORDER BY date)),
summed AS (
  SELECT p.file_path, p.date_from, p.date_to, p.balance_change,
         coalesce(sum(CAST(e.amount AS DECIMAL(18,2))), 0) AS ledger_sum
  FROM periods p LEFT JOIN ledger_entries e
    ON e.ledger_name = p.ledger_name AND e.date > p.date_from AND e.date <= p.date_to
  WHERE p.date_from IS NOT NULL GROUP BY ALL)
SELECT *, balance_change - ledger_sum AS difference FROM summed
"""

END_OF_DAY_BALANCE = "WITH" + _TYPED_SNAPSHOTS + """,
held AS (
  SELECT file_path, date, amount, regexp_replace(file_path, '[.]csv$', '') AS ledger_name FROM typed
  WHERE date IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_path, date ORDER BY line_no DESC) = 1),
moved AS (
  SELECT ledger_name, date, sum(CAST(amount AS DECIMAL(18,2))) AS day_change FROM ledger_entries
  WHERE date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
picked AS (
  SELECT h.file_path, m.ledger_name, m.date, m.day_change, h.date AS snapshot_date, h.amount
  FROM moved m JOIN held h USING (ledger_name)
  QUALIFY row_number() OVER (PARTITION BY h.file_path, m.date
                             ORDER BY h.date > m.date, abs(h.date - m.date)) = 1)
SELECT p.file_path, p.date, p.day_change, p.snapshot_date,
       p.amount + coalesce(sum(CASE WHEN m.date > p.snapshot_date AND m.date <= p.date THEN m.day_change
                                    WHEN m.date > p.date AND m.date <= p.snapshot_date THEN -m.day_change END), 0) AS balance
FROM picked p JOIN moved m USING (ledger_name)
GROUP BY p.file_path, p.date, p.day_change, p.snapshot_date, p.amount
"""

REPORT_CATEGORY_DRIFT = """
WITH reported AS (
  SELECT account_name, account_type, count(DISTINCT report_path) AS n_reports, max(written_at) AS last_written
  FROM report_lines WHERE account_name IS NOT NULL GROUP BY ALL),
current AS (
  SELECT DISTINCT r.account_name, c.account_type FROM reported r LEFT JOIN account_categories c USING (account_name))
SELECT r.account_name, r.account_type, 'report' AS side,
       EXISTS (SELECT 1 FROM current c WHERE c.account_name = r.account_name
               AND lower(trim(c.account_type)) = lower(trim(r.account_type))) AS respelled, n_reports, last_written
FROM reported r WHERE NOT EXISTS (
  SELECT 1 FROM current c WHERE c.account_name = r.account_name AND c.account_type IS NOT DISTINCT FROM r.account_type)
UNION ALL
SELECT c.account_name, c.account_type, 'categories',
       EXISTS (SELECT 1 FROM reported r WHERE c.account_name = r.account_name
               AND lower(trim(c.account_type)) = lower(trim(r.account_type))), 0, NULL
FROM current c WHERE NOT EXISTS (
  SELECT 1 FROM reported r WHERE c.account_name = r.account_name AND c.account_type IS NOT DISTINCT FROM r.account_type)
"""

REFERENCE_SQL = {
    "streaming_latest_snapshots": LATEST_SNAPSHOT_PER_FILE,
    "streaming_balance_report": BALANCE_REPORT,
    "streaming_ledger_import": STREAMING_LEDGER_IMPORT,
    "monthly_balance_history": MONTHLY_BALANCE_HISTORY,
    "balance_reconciliation": BALANCE_RECONCILIATION,
    "report_category_drift": REPORT_CATEGORY_DRIFT,
    "end_of_day_balance": END_OF_DAY_BALANCE,
}
