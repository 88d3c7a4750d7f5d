"""Independent DuckDB statements of what several jobs return, used to test the Spark jobs.

They read the raw study tables registered as views under their own names and are written
differently from the Spark code (whole-series windows, string normalisation, plain range
joins) so the two do not share mistakes. Each ``*_SQL`` constant is one complete query.
"""

from __future__ import annotations

# Parsing: normalise device text to ISO and let try_strptime reject impossible times.
_PARSE = """
{src}_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
           split_part(date_text, '/', 3) || '-' || lpad(split_part(date_text, '/', 1), 2, '0') || '-' ||
           lpad(split_part(date_text, '/', 2), 2, '0')
         WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN date_text END AS d_norm,
    CASE WHEN regexp_full_match(time_text, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') THEN lpad(time_text, 8, '0') END AS t_norm
  FROM {src}),
{src}_timed AS (
  SELECT *, try_strptime(d_norm, '%Y-%m-%d') AS d_ok,
         try_strptime(d_norm || ' ' || t_norm, '%Y-%m-%d %H:%M:%S') AS ts
  FROM {src}_parsed)"""

CLEAN_READINGS_CTE = _PARSE.format(src="cgm_rows") + """,
cgm_vals AS (
  SELECT patient_id, upload_id, row_index, clinic_id, received_at, ts, sensor_event,
         CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END AS glucose,
         CASE WHEN isnan(isig_value) THEN NULL ELSE isig_value END AS isig
  FROM cgm_rows_timed WHERE ts IS NOT NULL),
cgm_first AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, ts, glucose, isig, sensor_event
                               ORDER BY received_at, upload_id, row_index DESC) AS copy_rank
  FROM cgm_vals),
readings AS (
  SELECT patient_id,
         CAST(row_number() OVER (PARTITION BY patient_id ORDER BY ts, received_at, upload_id, row_index DESC) - 1 AS BIGINT) AS seq,
         ts, glucose, isig, sensor_event, upload_id, clinic_id
  FROM cgm_first WHERE copy_rank = 1)"""

CLEAN_PUMP_CTE = _PARSE.format(src="pump_rows") + """,
pump_vals AS (
  SELECT patient_id, upload_id, row_index, received_at, ts, alarm,
         CASE WHEN isnan(carb_input_g) THEN NULL ELSE carb_input_g END AS carbs,
         CASE WHEN isnan(bolus_estimate_u) THEN NULL ELSE bolus_estimate_u END AS bolus,
         CASE WHEN isnan(bolus_delivered_u) THEN NULL ELSE bolus_delivered_u END AS delivered,
         CASE WHEN isnan(basal_rate_u_h) THEN NULL ELSE basal_rate_u_h END AS basal_rate
  FROM pump_rows_timed WHERE ts IS NOT NULL),
pump_first AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, ts, carbs, bolus, delivered, basal_rate, alarm
                               ORDER BY received_at, upload_id, row_index DESC) AS copy_rank
  FROM pump_vals),
pump_events AS (
  SELECT patient_id,
         CAST(row_number() OVER (PARTITION BY patient_id ORDER BY ts, received_at, upload_id, row_index DESC) - 1 AS BIGINT) AS seq,
         ts, carbs, bolus, delivered, basal_rate, alarm, upload_id
  FROM pump_first WHERE copy_rank = 1)"""

CGM_READINGS_CLEAN_SQL = "WITH " + CLEAN_READINGS_CTE + "\nSELECT * FROM readings"

PUMP_EVENTS_CLEAN_SQL = "WITH " + CLEAN_PUMP_CTE + "\nSELECT * FROM pump_events"

EXPORT_QUARANTINE_SQL = "WITH " + _PARSE.format(src="cgm_rows") + "," + _PARSE.format(src="pump_rows") + """
SELECT 'cgm' AS source, upload_id, row_index, patient_id, date_text, time_text,
       CASE WHEN d_ok IS NULL THEN 'date' ELSE 'time' END AS reason
FROM cgm_rows_timed WHERE ts IS NULL
UNION ALL
SELECT 'pump', upload_id, row_index, patient_id, date_text, time_text,
       CASE WHEN d_ok IS NULL THEN 'date' ELSE 'time' END
FROM pump_rows_timed WHERE ts IS NULL"""

SWITCH_CTE = """
switches AS (
  SELECT patient_id, min(ts) AS switch_ts, count(*) AS n_markers
  FROM pump_events WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF' GROUP BY patient_id)"""

MODE_SWITCH_TIMES_SQL = "WITH " + CLEAN_PUMP_CTE + "," + SWITCH_CTE + """
SELECT p.patient_id, s.switch_ts, CAST(coalesce(s.n_markers, 0) AS BIGINT) AS n_markers
FROM patients p LEFT JOIN switches s USING (patient_id)"""

# Interpolation over a whole patient's series with unbounded frames.
_INTERPOLATE = """
{name}_ends AS (
  SELECT *,
    last_value(CASE WHEN glucose IS NOT NULL THEN {pos} END IGNORE NULLS) OVER
      (PARTITION BY patient_id ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_pos,
    last_value(glucose IGNORE NULLS) OVER
      (PARTITION BY patient_id ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_val,
    first_value(CASE WHEN glucose IS NOT NULL THEN {pos} END IGNORE NULLS) OVER
      (PARTITION BY patient_id ORDER BY {pos} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_pos,
    first_value(glucose IGNORE NULLS) OVER
      (PARTITION BY patient_id ORDER BY {pos} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_val
  FROM {src}),
{name} AS (
  SELECT *, glucose IS NULL AND coalesce(a_val, b_val) IS NOT NULL AS filled,
    CASE WHEN glucose IS NOT NULL THEN glucose
         WHEN a_pos IS NOT NULL AND b_pos IS NOT NULL THEN a_val + (b_val - a_val) * ({pos} - a_pos) / (b_pos - a_pos)
         ELSE coalesce(a_val, b_val) END AS glucose_filled
  FROM {name}_ends)"""

INTERPOLATED_CTE = _INTERPOLATE.format(name="interpolated", src="readings", pos="seq")

INTERPOLATED_GLUCOSE_SQL = "WITH " + CLEAN_READINGS_CTE + "," + INTERPOLATED_CTE + """
SELECT patient_id, seq, ts, glucose_filled AS glucose, filled FROM interpolated"""

CLASSIFIED_CTE = CLEAN_READINGS_CTE + "," + CLEAN_PUMP_CTE + "," + SWITCH_CTE + """,
day_counts AS (
  SELECT patient_id, CAST(ts AS DATE) AS cal_day, count(*) AS n_rows FROM readings GROUP BY ALL),
bad_days AS (
  SELECT d.patient_id, d.cal_day FROM day_counts d LEFT JOIN switches s USING (patient_id)
  WHERE d.n_rows < 263 OR d.n_rows > 288 OR d.cal_day = CAST(s.switch_ts AS DATE)),
kept AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.patient_id ORDER BY r.seq) AS kpos
  FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM bad_days b WHERE b.patient_id = r.patient_id AND b.cal_day = CAST(r.ts AS DATE))),
""" + _INTERPOLATE.format(name="kept_filled", src="kept", pos="kpos") + """,
classified AS (
  SELECT k.patient_id, k.seq, k.ts, k.glucose_filled AS glucose,
         CASE WHEN s.switch_ts IS NULL OR k.ts <= s.switch_ts THEN 'manual' ELSE 'auto' END AS mode,
         CASE WHEN hour(k.ts) < 6 THEN 'night' ELSE 'day' END AS day_part,
         coalesce(k.glucose_filled > 180, false) AS above_180,
         coalesce(k.glucose_filled > 250, false) AS above_250,
         coalesce(k.glucose_filled BETWEEN 70 AND 180, false) AS in_70_180,
         coalesce(k.glucose_filled BETWEEN 70 AND 150, false) AS in_70_150,
         coalesce(k.glucose_filled < 70, false) AS below_70,
         coalesce(k.glucose_filled < 54, false) AS below_54
  FROM kept_filled k LEFT JOIN switches s USING (patient_id))"""

CLASSIFIED_READINGS_SQL = "WITH " + CLASSIFIED_CTE + "\nSELECT * FROM classified"

TIME_IN_RANGE_SQL = "WITH " + CLASSIFIED_CTE + """,
mode_days AS (
  SELECT patient_id, mode, count(DISTINCT CAST(ts AS DATE)) AS days FROM classified GROUP BY ALL),
flags AS (
  UNPIVOT classified ON above_180, above_250, in_70_180, in_70_150, below_70, below_54 INTO NAME band VALUE hit),
parts AS (
  SELECT patient_id, mode, day_part, band, hit FROM flags
  UNION ALL SELECT patient_id, mode, 'whole', band, hit FROM flags),
grid AS (
  SELECT m.patient_id, m.mode, m.days, p.day_part, b.band
  FROM mode_days m, (VALUES ('night'), ('day'), ('whole')) p(day_part),
       (VALUES ('above_180'), ('above_250'), ('in_70_180'), ('in_70_150'), ('below_70'), ('below_54')) b(band)),
counted AS (
  SELECT patient_id, mode, day_part, band, count(*) FILTER (WHERE hit) AS n FROM parts GROUP BY ALL)
SELECT g.patient_id, g.mode, g.day_part, g.band, CAST(coalesce(c.n, 0) AS BIGINT) AS n, CAST(g.days AS BIGINT) AS days,
       CAST(100 AS DOUBLE) * coalesce(c.n, 0) / (288 * g.days) AS pct
FROM grid g LEFT JOIN counted c USING (patient_id, mode, day_part, band)"""

DAILY_ROW_COUNTS_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT patient_id, CAST(ts AS DATE) AS cal_day, count(*) AS n_rows, count(glucose) AS n_glucose
FROM readings GROUP BY ALL"""

INVALID_DAYS_SQL = "WITH " + CLEAN_READINGS_CTE + "," + CLEAN_PUMP_CTE + "," + SWITCH_CTE + """,
day_counts AS (
  SELECT patient_id, CAST(ts AS DATE) AS cal_day, count(*) AS n_rows FROM readings GROUP BY ALL)
SELECT d.patient_id, d.cal_day, d.n_rows,
       CASE WHEN d.n_rows < 263 THEN 'short' WHEN d.n_rows > 288 THEN 'long' ELSE 'switch' END AS reason
FROM day_counts d LEFT JOIN switches s USING (patient_id)
WHERE d.n_rows < 263 OR d.n_rows > 288 OR d.cal_day = CAST(s.switch_ts AS DATE)"""

DAYS_PER_MODE_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT patient_id, mode, CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS days FROM classified GROUP BY ALL"""

DAILY_BAND_COUNTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT patient_id, CAST(ts AS DATE) AS cal_day, mode, count(*) AS n,
       count(*) FILTER (WHERE above_180) AS above_180, count(*) FILTER (WHERE above_250) AS above_250,
       count(*) FILTER (WHERE in_70_180) AS in_70_180, count(*) FILTER (WHERE in_70_150) AS in_70_150,
       count(*) FILTER (WHERE below_70) AS below_70, count(*) FILTER (WHERE below_54) AS below_54
FROM classified GROUP BY ALL"""

# Meals, anchors and windows: the next meal by a self-join on the least later (ts, seq), and the
# window by a plain range join of each anchor with all of its patient's interpolated readings.
_MEALS = """
meals AS (
  SELECT patient_id, seq, ts, carbs, bolus FROM pump_events
  WHERE carbs IS NOT NULL AND carbs <> 0 {extra}),
next_meal AS (
  SELECT a.patient_id, a.seq, min(b.ts) AS next_ts
  FROM meals a JOIN meals b ON a.patient_id = b.patient_id AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))
  GROUP BY ALL),
anchors AS (
  SELECT m.patient_id, m.seq AS anchor_seq, m.ts AS anchor_ts, n.next_ts, m.carbs, m.bolus
  FROM meals m JOIN next_meal n USING (patient_id, seq)
  WHERE n.next_ts >= m.ts + INTERVAL {gap} MINUTE)"""

_MEAL_WINDOWS = """,
matched AS (
  SELECT a.patient_id, a.anchor_seq, r.seq, r.ts, r.glucose_filled AS glucose,
         count(*) OVER (PARTITION BY a.patient_id, a.anchor_seq) AS n_matched,
         row_number() OVER (PARTITION BY a.patient_id, a.anchor_seq ORDER BY r.ts DESC, r.seq DESC) AS from_end
  FROM anchors a JOIN interpolated r ON r.patient_id = a.patient_id
   AND r.ts BETWEEN a.anchor_ts - INTERVAL 30 MINUTE AND a.anchor_ts + INTERVAL 120 MINUTE),
windows AS (
  SELECT m.patient_id, m.anchor_seq, a.anchor_ts, a.carbs, a.bolus, CAST(max(m.n_matched) AS BIGINT) AS n_matched,
         list(m.glucose ORDER BY m.ts, m.seq) AS window_values, count(m.glucose) AS n_present, count(*) AS n_kept
  FROM matched m JOIN anchors a USING (patient_id, anchor_seq)
  WHERE m.from_end <= 30 GROUP BY m.patient_id, m.anchor_seq, a.anchor_ts, a.carbs, a.bolus
  HAVING count(*) = 30 AND count(m.glucose) = 30)"""


def _meal_chain(require_bolus: bool, gap: int = 120) -> str:
    extra = "AND bolus IS NOT NULL" if require_bolus else ""
    return CLEAN_READINGS_CTE + "," + CLEAN_PUMP_CTE + "," + INTERPOLATED_CTE + "," + _MEALS.format(extra=extra, gap=gap)


MEAL_EVENTS_SQL = "WITH " + CLEAN_PUMP_CTE + "," + _MEALS.format(extra="", gap=120) + "\nSELECT * FROM meals"

MEAL_ANCHORS_SQL = "WITH " + CLEAN_PUMP_CTE + "," + _MEALS.format(extra="", gap=120) + "\nSELECT * FROM anchors"

NO_MEAL_ANCHORS_SQL = "WITH " + CLEAN_PUMP_CTE + "," + _MEALS.format(extra="", gap=240) + "\nSELECT * FROM anchors"

MEAL_WINDOWS_SQL = "WITH " + _meal_chain(False) + _MEAL_WINDOWS + """
SELECT patient_id, anchor_seq, anchor_ts, carbs, bolus, n_matched, window_values FROM windows"""

# Dose rules: bins from the least value of any dosed meal window, half-up rounding of the dose.
_TRANSACTIONS = _MEAL_WINDOWS + """,
origin AS (SELECT min(list_min(window_values)) AS o FROM windows),
tx AS (
  SELECT w.patient_id, w.anchor_seq,
         CAST(greatest(1, ceil((list_max(w.window_values) - o.o) / 20)) AS BIGINT) AS b_max,
         CAST(greatest(1, ceil((w.window_values[6] - o.o) / 20)) AS BIGINT) AS b_meal,
         CAST(CASE WHEN w.bolus >= 0 THEN floor(w.bolus + 0.5) ELSE ceil(w.bolus - 0.5) END AS BIGINT) AS i_bolus
  FROM windows w, origin o),
triples AS (SELECT b_max, b_meal, i_bolus, count(*) AS n FROM tx GROUP BY ALL),
pairs AS (SELECT b_max, b_meal, count(*) AS antecedent_n FROM tx GROUP BY ALL),
rules AS (
  SELECT t.b_max, t.b_meal, t.i_bolus, CAST(t.n AS BIGINT) AS n, CAST(p.antecedent_n AS BIGINT) AS antecedent_n,
         t.n / p.antecedent_n AS confidence
  FROM triples t JOIN pairs p USING (b_max, b_meal))"""

MEAL_TRANSACTIONS_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + "\nSELECT * FROM tx"

ITEMSET_COUNTS_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + "\nSELECT b_max, b_meal, i_bolus, n, antecedent_n FROM rules"

DOSE_RULE_CONFIDENCE_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + "\nSELECT * FROM rules"

MOST_FREQUENT_ITEMSETS_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + """
SELECT b_max, b_meal, i_bolus, n, printf('(%d, %d, %d)', b_max, b_meal, i_bolus) AS itemset
FROM rules WHERE n = (SELECT max(n) FROM rules)"""

TOP_CONFIDENCE_RULES_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + """
SELECT b_max, b_meal, i_bolus, confidence, printf('{%d,%d} -> %d', b_max, b_meal, i_bolus) AS rule
FROM rules WHERE confidence = (SELECT max(confidence) FROM rules)"""

ANOMALOUS_DOSE_RULES_SQL = "WITH " + _meal_chain(True) + _TRANSACTIONS + """
SELECT b_max, b_meal, i_bolus, confidence, printf('{%d,%d} -> %d', b_max, b_meal, i_bolus) AS rule
FROM rules WHERE confidence < 0.15"""
