"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each constant is one query over the raw tables registered as views under
their own names (``patients``, ``encounters``, ``conditions``,
``observations``, ``scoring_requests``, ``model_terms``).  They restate the
rules independently of the Spark code and serve as its test oracle:
:func:`render` fills in the HMAC pads of a secret, the reference day, the
cutoff and the model run.

The shared pieces are common table expressions: landed rows (calendar-month
folders, first row per id in months that received an append), the snapshot
at the cutoff (default: the latest landed month), typed columns, the token
map and the masked tables.
"""

from __future__ import annotations

import datetime as _dt

from cohortflow.functions.hashing import DATE_SHIFT_PREFIX, _pads

VALID = "regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])')"
DATE_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
TS_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|\\+00:00)'"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {DATE_RE}) THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {TS_RE}) THEN "
        f"try_strptime(regexp_replace({col}, '(Z|\\+00:00)$', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END"
    )


def _days(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"


def _hmac(expr: str) -> str:
    return "sha256(unhex('{opad}') || unhex(sha256(unhex('{ipad}') || encode(" + expr + "))))"


def _keyed(table: str) -> str:
    return f"""
{table[0]}_app AS (SELECT DISTINCT month FROM {table} WHERE {VALID} AND delivery > 0),
landed_{table} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY month, Id ORDER BY delivery, feed, line_no) AS _rn
    FROM {table} WHERE {VALID} AND month IN (SELECT month FROM {table[0]}_app)
  ) WHERE _rn = 1
  UNION ALL BY NAME
  SELECT * FROM {table} WHERE {VALID} AND month NOT IN (SELECT month FROM {table[0]}_app)
)"""


LANDED = (
    "WITH "
    + _keyed("patients") + ","
    + _keyed("encounters") + f""",
landed_conditions AS (SELECT * FROM conditions WHERE {VALID}),
landed_observations AS (SELECT * FROM observations WHERE {VALID}),
landed_months AS (
  SELECT month FROM landed_patients UNION SELECT month FROM landed_encounters
  UNION SELECT month FROM landed_conditions UNION SELECT month FROM landed_observations
),
cutoff AS (SELECT coalesce({{cutoff}}, max(month)) AS c FROM landed_months)"""
)

SNAPSHOT = LANDED + """,
snap_patients AS (SELECT * FROM landed_patients WHERE month <= (SELECT c FROM cutoff)),
snap_encounters AS (SELECT * FROM landed_encounters WHERE month <= (SELECT c FROM cutoff)),
snap_conditions AS (SELECT * FROM landed_conditions WHERE month <= (SELECT c FROM cutoff)),
snap_observations AS (SELECT * FROM landed_observations WHERE month <= (SELECT c FROM cutoff))"""

TYPED = SNAPSHOT + f""",
t_patients AS (SELECT * REPLACE ({_date('BIRTHDATE')} AS BIRTHDATE, {_date('DEATHDATE')} AS DEATHDATE) FROM snap_patients),
t_encounters AS (SELECT * REPLACE ({_ts('START')} AS START, {_ts('STOP')} AS STOP) FROM snap_encounters),
t_conditions AS (SELECT * REPLACE ({_date('START')} AS START, {_date('STOP')} AS STOP) FROM snap_conditions),
t_observations AS (SELECT * REPLACE ({_ts('DATE')} AS DATE) FROM snap_observations)"""

_TOKEN = _hmac("Id")
_OFFSET = "CAST(CAST(('0x' || substr(" + _hmac(f"'{DATE_SHIFT_PREFIX}' || patient_token") + ", 1, 15)) AS UBIGINT) % {max_days} AS INTEGER)"


def _masked_ctes(shift: dict[str, bool]) -> str:
    def moved(col, kind, table):
        if not shift[f"{table}.{col}"]:
            return col
        step = f"{col} + to_days(offset_days)" if kind == "ts" else f"{col} + offset_days"
        return f"CASE WHEN patient_token IS NOT NULL THEN {step} END"

    return TYPED + f""",
tokens0 AS (SELECT Id, min(month) AS first_month FROM snap_patients WHERE Id IS NOT NULL GROUP BY Id),
tokens1 AS (SELECT Id, {_TOKEN} AS patient_token, first_month FROM tokens0),
tokens AS (SELECT *, {_OFFSET} AS offset_days FROM tokens1),
p_tok AS (SELECT *, {_TOKEN} AS patient_token FROM t_patients),
p_off AS (SELECT *, CASE WHEN patient_token IS NOT NULL THEN {_OFFSET} END AS offset_days FROM p_tok),
m_patients AS (
  SELECT patient_token, {moved('BIRTHDATE', 'date', 'patients')} AS BIRTHDATE,
         {moved('DEATHDATE', 'date', 'patients')} AS DEATHDATE,
         MARITAL, RACE, ETHNICITY, GENDER, STATE, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, INCOME,
         month, delivery, feed, line_no, (SELECT c FROM cutoff) AS as_of
  FROM p_off
),
e_tok AS (SELECT e.*, t.patient_token, t.offset_days FROM t_encounters e LEFT JOIN tokens t ON e.PATIENT = t.Id),
m_encounters AS (
  SELECT patient_token, Id, {moved('START', 'ts', 'encounters')} AS START, {moved('STOP', 'ts', 'encounters')} AS STOP,
         ORGANIZATION, PROVIDER, PAYER, ENCOUNTERCLASS, CODE, DESCRIPTION, BASE_ENCOUNTER_COST,
         TOTAL_CLAIM_COST, PAYER_COVERAGE, REASONCODE, REASONDESCRIPTION,
         month, delivery, feed, line_no, (SELECT c FROM cutoff) AS as_of
  FROM e_tok
),
c_tok AS (SELECT x.*, t.patient_token, t.offset_days FROM t_conditions x LEFT JOIN tokens t ON x.PATIENT = t.Id),
m_conditions AS (
  SELECT patient_token, {moved('START', 'date', 'conditions')} AS START, {moved('STOP', 'date', 'conditions')} AS STOP,
         ENCOUNTER, CODE, DESCRIPTION, month, delivery, feed, line_no, (SELECT c FROM cutoff) AS as_of
  FROM c_tok
),
o_tok AS (SELECT x.*, t.patient_token, t.offset_days FROM t_observations x LEFT JOIN tokens t ON x.PATIENT = t.Id),
m_observations AS (
  SELECT patient_token, {moved('DATE', 'ts', 'observations')} AS DATE, ENCOUNTER, CATEGORY, CODE, DESCRIPTION,
         VALUE, UNITS, TYPE, month, delivery, feed, line_no, (SELECT c FROM cutoff) AS as_of
  FROM o_tok
)"""


_FULL = {k: True for k in (
    "patients.BIRTHDATE", "patients.DEATHDATE", "encounters.START", "encounters.STOP",
    "conditions.START", "conditions.STOP", "observations.DATE",
)}
_REFERENCE = dict(_FULL, **{
    "patients.DEATHDATE": False, "conditions.START": False, "conditions.STOP": False, "observations.DATE": False,
})
MASKED = _masked_ctes(_FULL)
MASKED_REFERENCE = _masked_ctes(_REFERENCE)

FEATURES = MASKED + f""",
stays AS (
  SELECT patient_token, Id, START, STOP, {_days('START', 'STOP')} AS los_days, month
  FROM m_encounters
  WHERE lower(ENCOUNTERCLASS) = 'inpatient' AND patient_token IS NOT NULL
    AND START IS NOT NULL AND STOP IS NOT NULL AND {_days('START', 'STOP')} >= 2.0
),
nexts AS (
  SELECT *, lead(START) OVER (PARTITION BY patient_token ORDER BY START, STOP, Id, month) AS next_start FROM stays
),
events AS (
  SELECT *, {_days('STOP', 'next_start')} AS gap_days,
         coalesce({_days('STOP', 'next_start')} BETWEEN 2.0 AND 30.0, false) AS readmit
  FROM nexts
),
labels AS (SELECT patient_token, CAST(bool_or(readmit) AS INTEGER) AS readmit_30d FROM events GROUP BY patient_token),
enc_stats AS (
  SELECT patient_token, count(START) AS encounter_count, avg({_days('START', 'STOP')}) AS avg_enc_duration_days,
         min(START) AS first_encounter, max(START) AS last_encounter,
         {_days('min(START)', 'max(START)')} AS active_span_days
  FROM m_encounters WHERE patient_token IS NOT NULL GROUP BY patient_token
),
cond_counts AS (SELECT patient_token, count(*) AS condition_count FROM m_conditions WHERE patient_token IS NOT NULL GROUP BY patient_token),
features AS (
  SELECT p.patient_token, round(datediff('day', p.BIRTHDATE, DATE '{{today}}') / 365.25, 1) AS age_years,
         p.GENDER, p.RACE, p.ETHNICITY, p.MARITAL, p.STATE,
         p.HEALTHCARE_EXPENSES, p.HEALTHCARE_COVERAGE, p.INCOME,
         CAST(coalesce(s.encounter_count, 0) AS BIGINT) AS encounter_count,
         coalesce(s.avg_enc_duration_days, 0) AS avg_enc_duration_days,
         s.first_encounter, s.last_encounter,
         coalesce(s.active_span_days, 0) AS active_span_days,
         CAST(coalesce(c.condition_count, 0) AS BIGINT) AS condition_count,
         CAST(coalesce(l.readmit_30d, 0) AS INTEGER) AS readmit_30d,
         p.month AS _month, p.delivery AS _delivery, p.feed AS _feed, p.line_no AS _line_no
  FROM m_patients p
  LEFT JOIN enc_stats s ON p.patient_token = s.patient_token
  LEFT JOIN cond_counts c ON p.patient_token = c.patient_token
  LEFT JOIN labels l ON p.patient_token = l.patient_token
)"""

# --- landing -----------------------------------------------------------
LANDED_PATIENTS = LANDED + "\nSELECT * FROM landed_patients"
LANDED_ENCOUNTERS = LANDED + "\nSELECT * FROM landed_encounters"
LANDED_CONDITIONS = LANDED + "\nSELECT * FROM landed_conditions"
LANDED_OBSERVATIONS = LANDED + "\nSELECT * FROM landed_observations"

LAND_MONTH = LANDED + """
SELECT 'patients' AS table_name, month, count(*) AS rows, count(DISTINCT Id) AS distinct_ids,
       count(DISTINCT delivery) AS deliveries FROM landed_patients GROUP BY month
UNION ALL SELECT 'encounters', month, count(*), count(DISTINCT Id), count(DISTINCT delivery) FROM landed_encounters GROUP BY month
UNION ALL SELECT 'conditions', month, count(*), NULL, count(DISTINCT delivery) FROM landed_conditions GROUP BY month
UNION ALL SELECT 'observations', month, count(*), NULL, count(DISTINCT delivery) FROM landed_observations GROUP BY month"""


def _discards(table: str, keyed: bool) -> str:
    invalid = (
        f"SELECT '{table}' AS table_name, month, delivery, feed, line_no, "
        f"{'Id' if keyed else 'CAST(NULL AS VARCHAR)'} AS Id, 'invalid_month' AS reason, "
        f"CAST(NULL AS INTEGER) AS kept_delivery, CAST(NULL AS VARCHAR) AS kept_feed, CAST(NULL AS BIGINT) AS kept_line_no "
        f"FROM {table} WHERE NOT {VALID}"
    )
    if not keyed:
        return invalid
    return invalid + f"""
UNION ALL
SELECT '{table}', r.month, r.delivery, r.feed, r.line_no, r.Id, 'duplicate_id', k.delivery, k.feed, k.line_no
FROM {table} r JOIN landed_{table} k ON r.month = k.month AND r.Id IS NOT DISTINCT FROM k.Id
WHERE {VALID.replace('month', 'r.month')} AND r.month IN (SELECT month FROM {table[0]}_app)
  AND NOT (r.delivery = k.delivery AND r.feed = k.feed AND r.line_no = k.line_no)"""


APPEND_DISCARDS = LANDED + "\n" + "\nUNION ALL\n".join([
    _discards("patients", True), _discards("encounters", True),
    _discards("conditions", False), _discards("observations", False),
])

TYPED_PATIENTS = LANDED + f"\nSELECT * REPLACE ({_date('BIRTHDATE')} AS BIRTHDATE, {_date('DEATHDATE')} AS DEATHDATE) FROM landed_patients"
TYPED_ENCOUNTERS = LANDED + f"\nSELECT * REPLACE ({_ts('START')} AS START, {_ts('STOP')} AS STOP) FROM landed_encounters"
TYPED_CONDITIONS = LANDED + f"\nSELECT * REPLACE ({_date('START')} AS START, {_date('STOP')} AS STOP) FROM landed_conditions"
TYPED_OBSERVATIONS = LANDED + f"\nSELECT * REPLACE ({_ts('DATE')} AS DATE) FROM landed_observations"

SNAPSHOT_AS_OF = SNAPSHOT + """
SELECT 'patients' AS table_name, month, (SELECT c FROM cutoff) AS as_of, count(*) AS rows FROM snap_patients GROUP BY month
UNION ALL SELECT 'encounters', month, (SELECT c FROM cutoff), count(*) FROM snap_encounters GROUP BY month
UNION ALL SELECT 'conditions', month, (SELECT c FROM cutoff), count(*) FROM snap_conditions GROUP BY month
UNION ALL SELECT 'observations', month, (SELECT c FROM cutoff), count(*) FROM snap_observations GROUP BY month"""

LATEST_SNAPSHOT = SNAPSHOT + """
SELECT 'patients' AS table_name, (SELECT c FROM cutoff) AS as_of, count(DISTINCT month) AS months, count(*) AS rows FROM snap_patients
UNION ALL SELECT 'encounters', (SELECT c FROM cutoff), count(DISTINCT month), count(*) FROM snap_encounters
UNION ALL SELECT 'conditions', (SELECT c FROM cutoff), count(DISTINCT month), count(*) FROM snap_conditions
UNION ALL SELECT 'observations', (SELECT c FROM cutoff), count(DISTINCT month), count(*) FROM snap_observations"""

# --- de-identification -------------------------------------------------
PATIENT_TOKEN_MAP = MASKED + "\nSELECT Id, patient_token, first_month FROM tokens"
DATE_SHIFT_OFFSETS = MASKED + "\nSELECT patient_token, offset_days FROM tokens"
MASKED_PATIENTS = MASKED + "\nSELECT * FROM m_patients"
MASKED_ENCOUNTERS = MASKED + "\nSELECT * FROM m_encounters"
MASKED_CONDITIONS = MASKED + "\nSELECT * FROM m_conditions"
MASKED_OBSERVATIONS = MASKED + "\nSELECT * FROM m_observations"


def _mask_report(shifted: tuple[int, int, int, int]) -> str:
    p, e, c, o = shifted
    return f"""
SELECT 'patients' AS table_name, (SELECT c FROM cutoff) AS as_of, count(*) AS rows,
       count(*) FILTER (WHERE patient_token IS NULL) AS null_token_rows, {p} AS shifted_columns FROM m_patients
UNION ALL SELECT 'encounters', (SELECT c FROM cutoff), count(*), count(*) FILTER (WHERE patient_token IS NULL), {e} FROM m_encounters
UNION ALL SELECT 'conditions', (SELECT c FROM cutoff), count(*), count(*) FILTER (WHERE patient_token IS NULL), {c} FROM m_conditions
UNION ALL SELECT 'observations', (SELECT c FROM cutoff), count(*), count(*) FILTER (WHERE patient_token IS NULL), {o} FROM m_observations"""


MASK_SNAPSHOT = MASKED + _mask_report((2, 2, 2, 1))
MASK_SNAPSHOT_REFERENCE_PRESET = MASKED_REFERENCE + _mask_report((1, 2, 0, 0))

ORPHAN_CHILD_ROWS = SNAPSHOT + """,
ids AS (SELECT DISTINCT Id FROM snap_patients WHERE Id IS NOT NULL)
SELECT 'encounters' AS table_name, month, count(*) AS rows,
       count(*) FILTER (WHERE PATIENT IS NULL OR PATIENT NOT IN (SELECT Id FROM ids)) AS orphan_rows,
       count(*) FILTER (WHERE PATIENT IS NULL) AS null_patient_rows FROM snap_encounters GROUP BY month
UNION ALL SELECT 'conditions', month, count(*),
       count(*) FILTER (WHERE PATIENT IS NULL OR PATIENT NOT IN (SELECT Id FROM ids)),
       count(*) FILTER (WHERE PATIENT IS NULL) FROM snap_conditions GROUP BY month
UNION ALL SELECT 'observations', month, count(*),
       count(*) FILTER (WHERE PATIENT IS NULL OR PATIENT NOT IN (SELECT Id FROM ids)),
       count(*) FILTER (WHERE PATIENT IS NULL) FROM snap_observations GROUP BY month"""


def _repeats(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (month, delivery, feed, line_no) FROM snap_{table})) AS distinct_contents "
        f"FROM snap_{table}"
    )


REPEATED_CHILD_ROWS = SNAPSHOT + """
SELECT table_name, rows, distinct_contents, rows - distinct_contents AS repeated_rows FROM (
""" + "\nUNION ALL\n".join(_repeats(t) for t in ("encounters", "conditions", "observations")) + "\n)"

# --- features and labels -----------------------------------------------
ENCOUNTER_DURATIONS = MASKED + f"\nSELECT patient_token, Id, month, delivery, feed, line_no, {_days('START', 'STOP')} AS duration_days FROM m_encounters"
PATIENT_AGE = MASKED + "\nSELECT patient_token, month, delivery, feed, line_no, round(datediff('day', BIRTHDATE, DATE '{today}') / 365.25, 1) AS age_years FROM m_patients"
DEMOGRAPHICS = MASKED + """
SELECT patient_token, round(datediff('day', BIRTHDATE, DATE '{today}') / 365.25, 1) AS age_years,
       GENDER, RACE, ETHNICITY, MARITAL, STATE, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, INCOME,
       month, delivery, feed, line_no
FROM m_patients"""
ENCOUNTER_STATS = FEATURES + "\nSELECT * FROM enc_stats"
CONDITION_COUNTS = FEATURES + "\nSELECT * FROM cond_counts"
QUALIFYING_STAYS = FEATURES + "\nSELECT * FROM stays"
NEXT_ADMISSION = FEATURES + "\nSELECT * FROM nexts"
READMISSION_EVENTS = FEATURES + "\nSELECT * FROM events"
READMISSION_LABELS = FEATURES + "\nSELECT * FROM labels"
BUILD_PATIENT_FEATURES = FEATURES + "\nSELECT * EXCLUDE (_month, _delivery, _feed, _line_no) FROM features"
DISCHARGE_FEATURES = FEATURES + f""",
people AS (
  SELECT * FROM m_patients WHERE patient_token IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_token ORDER BY month, delivery, feed, line_no) = 1
),
discharges AS (
  SELECT patient_token, STOP AS discharged_at, min(month) AS month, max(los_days) AS los_days,
         CAST(bool_or(readmit) AS INTEGER) AS readmit
  FROM events GROUP BY patient_token, STOP
)
SELECT d.patient_token, d.discharged_at, d.month, d.los_days,
       round(datediff('day', p.BIRTHDATE, CAST(d.discharged_at AS DATE)) / 365.25, 1) AS age_years,
       p.GENDER, p.RACE, p.ETHNICITY, p.MARITAL, p.STATE,
       (SELECT count(*) FROM m_encounters e WHERE e.patient_token = d.patient_token AND e.START <= d.discharged_at) AS encounter_count,
       (SELECT avg({_days('e.START', 'e.STOP')}) FROM m_encounters e WHERE e.patient_token = d.patient_token
          AND e.START <= d.discharged_at AND e.STOP <= d.discharged_at) AS avg_enc_duration_days,
       (SELECT count(*) FROM m_conditions c WHERE c.patient_token = d.patient_token
          AND c.START <= CAST(d.discharged_at AS DATE)) AS condition_count,
       d.readmit
FROM discharges d LEFT JOIN people p ON d.patient_token = p.patient_token"""
LATEST_OBSERVATIONS = MASKED + """
SELECT patient_token, CODE, DATE, VALUE, UNITS, measured_times FROM (
  SELECT *, count(DISTINCT DATE) OVER (PARTITION BY patient_token, CODE) AS measured_times,
         row_number() OVER (PARTITION BY patient_token, CODE ORDER BY DATE DESC, month, delivery, feed, line_no) AS place
  FROM m_observations WHERE patient_token IS NOT NULL AND DATE IS NOT NULL AND VALUE IS NOT NULL
) WHERE place = 1"""
REIDENTIFICATION_RISK = MASKED + """
SELECT year(BIRTHDATE) AS birth_year, GENDER, RACE, ETHNICITY, MARITAL, STATE,
       count(DISTINCT patient_token) AS patients, count(DISTINCT patient_token) < 5 AS at_risk
FROM m_patients GROUP BY ALL"""

HOSPITAL_EPISODES = MASKED + f""",
known AS (
  SELECT DISTINCT patient_token, START, STOP FROM m_encounters
  WHERE lower(ENCOUNTERCLASS) = 'inpatient' AND patient_token IS NOT NULL AND STOP >= START
),
marked AS (
  SELECT *, coalesce(START >= max(STOP) OVER (
    PARTITION BY patient_token ORDER BY START, STOP ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) + INTERVAL 2 DAY, true) AS opens FROM known
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY patient_token ORDER BY START, STOP ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
),
episodes AS (
  SELECT patient_token, min(START) AS admitted_at, max(STOP) AS discharged_at, count(*) AS stays
  FROM numbered GROUP BY patient_token, episode HAVING {_days('min(START)', 'max(STOP)')} >= 2
),
followed AS (SELECT *, lead(admitted_at) OVER (PARTITION BY patient_token ORDER BY admitted_at) AS next_admitted_at FROM episodes)
SELECT *, coalesce({_days('discharged_at', 'next_admitted_at')} <= 30, false) AS readmit FROM followed"""

COMORBIDITY_READMISSION = FEATURES + """,
has AS (SELECT DISTINCT c.patient_token, c.CODE, l.readmit_30d FROM m_conditions c JOIN labels l ON c.patient_token = l.patient_token),
pairs AS (
  SELECT a.CODE AS code_a, b.CODE AS code_b, count(*) AS patients, sum(a.readmit_30d)::BIGINT AS readmitted
  FROM has a JOIN has b ON a.patient_token = b.patient_token AND a.CODE <= b.CODE GROUP BY a.CODE, b.CODE
)
SELECT *, readmitted / patients AS rate, readmitted / patients / nullif((SELECT avg(readmit_30d) FROM labels), 0) AS lift FROM pairs"""


def _conflicts(table: str, start: str, day: str, stop: bool = True, linked: bool = True) -> str:
    problems = {
        "before_birth": f"{day} < l.BIRTHDATE",
        "after_death": f"{day} > l.DEATHDATE",
    }
    if stop:
        problems["stop_before_start"] = f"r.STOP < r.{start}"
    if linked:
        exists = "EXISTS (SELECT 1 FROM t_encounters e WHERE e.Id = r.ENCOUNTER"
        problems["unknown_encounter"] = f"NOT {exists})"
        problems["other_patient"] = f"{exists}) AND NOT {exists} AND e.PATIENT = r.PATIENT)"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, r.month, r.delivery, r.feed, r.line_no, '{name}' AS problem "
        f"FROM t_{table} r LEFT JOIN life l ON l.Id = r.PATIENT WHERE {wrong}"
        for name, wrong in problems.items()
    )


RECORD_CONFLICTS = TYPED + """,
life AS (
  SELECT * FROM t_patients WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY month, delivery, feed, line_no) = 1
)
""" + "\nUNION ALL\n".join([
    _conflicts("encounters", "START", "CAST(r.START AS DATE)", linked=False),
    _conflicts("conditions", "START", "r.START"),
    _conflicts("observations", "DATE", "CAST(r.DATE AS DATE)", stop=False),
])

LABEL_DISTRIBUTION = FEATURES + """
SELECT readmit_30d, count(*) AS rows, sum(count(*)) OVER () AS total, count(*) / sum(count(*)) OVER () AS share
FROM features GROUP BY readmit_30d"""
REQUIRE_TWO_CLASSES = FEATURES + """
SELECT count(*) AS rows, count(DISTINCT readmit_30d) AS classes, count(DISTINCT readmit_30d) >= 2 AS passed FROM features"""
READMISSION_RATE_BY_GROUP = FEATURES + """
SELECT attribute, value, count(*) AS rows, count(*) FILTER (WHERE readmit_30d = 1) AS positives,
       count(*) FILTER (WHERE readmit_30d = 1) / count(*) AS rate
FROM (
  SELECT 'GENDER' AS attribute, GENDER AS value, readmit_30d FROM features
  UNION ALL SELECT 'RACE', RACE, readmit_30d FROM features
  UNION ALL SELECT 'ETHNICITY', ETHNICITY, readmit_30d FROM features
  UNION ALL SELECT 'MARITAL', MARITAL, readmit_30d FROM features
  UNION ALL SELECT 'STATE', STATE, readmit_30d FROM features
) GROUP BY attribute, value"""
SELECT_MODEL_FEATURES = FEATURES + """
SELECT GENDER, RACE, ETHNICITY, MARITAL, STATE, age_years, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, INCOME,
       encounter_count, avg_enc_duration_days, active_span_days, condition_count, readmit_30d
FROM features"""
CLASS_WEIGHTS = FEATURES + """
SELECT readmit_30d, count(*) AS rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM features GROUP BY readmit_30d"""

_NUMERIC = (
    "age_years", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
    "encounter_count", "avg_enc_duration_days", "active_span_days", "condition_count",
)


def _numeric_stats() -> str:
    parts = []
    for i, c in enumerate(_NUMERIC):
        parts.append(
            f"SELECT '{c}' AS feature, {i} AS position, m AS median, "
            f"avg(coalesce(CAST({c} AS DOUBLE), m)) AS mean, "
            f"CASE WHEN stddev_pop(coalesce(CAST({c} AS DOUBLE), m)) = 0 THEN 1.0 "
            f"ELSE stddev_pop(coalesce(CAST({c} AS DOUBLE), m)) END AS scale "
            f"FROM features, (SELECT median(CAST({c} AS DOUBLE)) AS m FROM features) WHERE m IS NOT NULL GROUP BY m"
        )
    return "\n".join(["SELECT * FROM (", "\nUNION ALL\n".join(parts), ")"])


NUMERIC_PREPROCESSING = FEATURES + "\n" + _numeric_stats()

_CATEGORICAL = ("GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE")


def _category_levels() -> str:
    parts = []
    for c in _CATEGORICAL:
        parts.append(
            f"""SELECT '{c}' AS feature, level, CAST(row_number() OVER (ORDER BY encode(level)) - 1 AS INTEGER) AS position,
       level = (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM features WHERE {c} IS NOT NULL GROUP BY {c}
                               ORDER BY n DESC, encode(v) LIMIT 1)) AS is_fill
FROM (SELECT DISTINCT {c} AS level FROM features WHERE {c} IS NOT NULL)"""
        )
    return "\n".join(["SELECT * FROM (", "\nUNION ALL\n".join(parts), ")"])


CATEGORY_LEVELS = FEATURES + "\n" + _category_levels()

# --- scoring -----------------------------------------------------------
_NUM_FIELDS = ("age_years", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME", "avg_enc_duration_days", "active_span_days")
_INT_FIELDS = ("encounter_count", "condition_count")
_STR_FIELDS = _CATEGORICAL
_ORDER = (
    "age_years", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
    "encounter_count", "avg_enc_duration_days", "active_span_days", "condition_count",
    "GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE", "patient_token",
)
_NUMTEXT = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _field_value(name: str) -> str:
    t = f"json_type(payload, '$.{name}')"
    s = f"json_extract_string(payload, '$.{name}')"
    if name in _STR_FIELDS or name == "patient_token":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    number = (
        f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, {_NUMTEXT}) THEN TRY_CAST({s} AS DOUBLE) END"
    )
    if name in _INT_FIELDS:
        return f"CASE WHEN ({number}) = floor({number}) THEN TRY_CAST({number} AS BIGINT) END"
    return number


def _requests() -> str:
    missing = {n: f"(json_type(payload, '$.{n}') IS NULL OR json_type(payload, '$.{n}') = 'NULL')" for n in _ORDER}
    values = ",\n         ".join(f"{_field_value(n)} AS {n}" for n in _ORDER)
    not_object = "json_type(payload) <> 'OBJECT'"
    reason = [f"CASE WHEN {not_object} THEN 'malformed_json'"]
    field = [f"CASE WHEN {not_object} THEN NULL"]
    for n in _ORDER:
        if n != "patient_token":
            reason.append(f"WHEN {missing[n]} THEN 'missing_field'")
            field.append(f"WHEN {missing[n]} THEN '{n}'")
        reason.append(f"WHEN NOT {missing[n]} AND ({_field_value(n)}) IS NULL THEN 'bad_type'")
        field.append(f"WHEN NOT {missing[n]} AND ({_field_value(n)}) IS NULL THEN '{n}'")
    # Invalid JSON is replaced by a JSON string, which is valid but no object.
    return f"""WITH req AS (SELECT DISTINCT * FROM scoring_requests),
j AS (
  SELECT request_id, received_at, payload AS raw,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE '"x"' END AS payload
  FROM req
),
parsed AS (
  SELECT request_id, received_at, raw AS payload,
         {values},
         {' '.join(reason)} END AS reason,
         {' '.join(field)} END AS field
  FROM j
)"""


REQUESTS = _requests()
VALIDATE_REQUESTS = REQUESTS + """
SELECT request_id, received_at, patient_token, age_years, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, INCOME,
       encounter_count, avg_enc_duration_days, active_span_days, condition_count, GENDER, RACE, ETHNICITY, MARITAL, STATE
FROM parsed WHERE reason IS NULL"""
REJECTED_REQUESTS = REQUESTS + "\nSELECT request_id, received_at, reason, field, payload FROM parsed WHERE reason IS NOT NULL"


def _logit(source: str) -> str:
    return f"""
run AS (SELECT coalesce({{run_id}}, (SELECT run_id FROM model_terms ORDER BY trained_at DESC, run_id DESC LIMIT 1)) AS r),
terms AS (SELECT DISTINCT * FROM model_terms WHERE run_id = (SELECT r FROM run)),
src AS ({source}),
num AS (
  SELECT s._key, coalesce(sum(t.weight * ((coalesce(CASE t.feature {' '.join(f"WHEN '{c}' THEN CAST(s.{c} AS DOUBLE)" for c in _NUMERIC)} END, t.fill_number) - t.center) / nullif(t.scale, 0))), 0) AS z
  FROM src s, terms t WHERE t.term = 'numeric' GROUP BY s._key
),
fills AS (SELECT DISTINCT feature, fill_level FROM terms WHERE term = 'category'),
cat AS (
  SELECT s._key, coalesce(sum(t.weight), 0) AS z
  FROM src s
  LEFT JOIN (
    SELECT s2._key, t.weight FROM src s2, terms t, fills f
    WHERE t.term = 'category' AND f.feature = t.feature
      AND t.level = coalesce(CASE t.feature {' '.join(f"WHEN '{c}' THEN s2.{c}" for c in _CATEGORICAL)} END, f.fill_level)
  ) t ON s._key = t._key
  GROUP BY s._key
),
scored AS (
  SELECT s.*, 1.0 / (1.0 + exp(-((SELECT weight FROM terms WHERE term = 'intercept') + n.z + c.z))) AS probability,
         (SELECT max(threshold) FROM terms) AS threshold, (SELECT r FROM run) AS run_id
  FROM src s JOIN num n ON s._key = n._key JOIN cat c ON s._key = c._key
)"""


SCORE_REQUESTS = VALIDATE_REQUESTS.split("\nSELECT request_id, received_at, patient_token")[0] + "," + _logit(
    "SELECT *, request_id AS _key FROM parsed WHERE reason IS NULL"
) + """
SELECT request_id, patient_token, probability, CAST(probability >= threshold AS INTEGER) AS prediction, threshold, run_id
FROM scored"""

SCORED_FEATURES = FEATURES + "," + _logit(
    "SELECT *, concat_ws('|', _month, _delivery, _feed, _line_no) AS _key FROM features"
)
SCORE_PATIENT_FEATURES = SCORED_FEATURES + """
SELECT patient_token, readmit_30d, probability, CAST(probability >= threshold AS INTEGER) AS prediction, threshold, run_id
FROM scored"""
CONFUSION_MATRIX = SCORED_FEATURES + """,
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT c.actual, c.predicted, count(s.readmit_30d) AS n
FROM cells c LEFT JOIN (SELECT readmit_30d, CAST(probability >= threshold AS INTEGER) AS pred FROM scored) s
  ON s.readmit_30d = c.actual AND s.pred = c.predicted
GROUP BY c.actual, c.predicted"""

RISK_BANDS = SCORED_FEATURES + """,
placed AS (
  SELECT probability, readmit_30d, 1 + floor(10 * (rank() OVER (ORDER BY probability DESC) - 1) / count(*) OVER ()) AS band
  FROM scored WHERE probability IS NOT NULL
),
bands AS (
  SELECT CAST(band AS INTEGER) AS band, count(*) AS rows, min(probability) AS min_probability, avg(probability) AS mean_probability,
         count(*) FILTER (WHERE readmit_30d = 1) AS positives
  FROM placed GROUP BY band
)
SELECT *, positives / rows AS rate,
       sum(positives) OVER (ORDER BY band) / nullif((SELECT sum(positives) FROM bands), 0) AS captured
FROM bands"""

_REQUEST_FEATURES = SCORE_REQUESTS.rsplit("\nSELECT request_id, patient_token, probability", 1)[0] + """,
asked AS (
""" + "\n  UNION ALL\n".join(
    [f"  SELECT request_id, received_at, '{c}' AS feature, CAST({c} AS DOUBLE) AS x, CAST(NULL AS VARCHAR) AS value FROM src" for c in _NUMERIC]
    + [f"  SELECT request_id, received_at, '{c}', NULL, {c} FROM src" for c in _CATEGORICAL]
) + """
)"""
SCORE_EXPLANATIONS = _REQUEST_FEATURES + """,
parts AS (
  SELECT a.request_id, a.feature, a.value,
         CASE WHEN a.value IS NULL THEN n.weight * ((a.x - n.center) / nullif(n.scale, 0)) ELSE coalesce(l.weight, 0) END AS contribution
  FROM asked a
  LEFT JOIN terms n ON n.term = 'numeric' AND n.feature = a.feature
  LEFT JOIN terms l ON l.term = 'category' AND l.feature = a.feature AND l.level = a.value
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY contribution DESC NULLS LAST, feature) AS rank FROM parts"""
SERVING_SKEW_BY_MONTH = _REQUEST_FEATURES + """
SELECT strftime(a.received_at AT TIME ZONE 'UTC', '%Y%m') AS month, a.feature, count(*) AS requests, avg(a.x) AS mean,
       (avg(a.x) - any_value(n.center)) / nullif(any_value(n.scale), 0) AS shift,
       CASE WHEN count(a.value) > 0 THEN avg(CAST(l.level IS NULL AS INTEGER)) END AS unseen_share
FROM asked a
LEFT JOIN terms n ON n.term = 'numeric' AND n.feature = a.feature
LEFT JOIN terms l ON l.term = 'category' AND l.feature = a.feature AND l.level = a.value
GROUP BY ALL"""

CLASSIFICATION_METRICS = SCORED_FEATURES + """,
by_score AS (
  SELECT probability AS s, count(*) FILTER (WHERE readmit_30d = 1) AS pos, count(*) FILTER (WHERE readmit_30d <> 1) AS neg
  FROM scored GROUP BY probability
),
cum AS (
  SELECT *, sum(pos) OVER (ORDER BY s ROWS UNBOUNDED PRECEDING) - pos AS pos_below,
            sum(neg) OVER (ORDER BY s ROWS UNBOUNDED PRECEDING) - neg AS neg_below
  FROM by_score
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM by_score),
rank_metrics AS (
  SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
              THEN sum(pos * (neg_below + 0.5 * neg)) / ((SELECT P FROM tot) * (SELECT N FROM tot)) END AS roc_auc,
         CASE WHEN (SELECT P FROM tot) > 0
              THEN sum(CASE WHEN pos > 0 THEN pos * ((SELECT P FROM tot) - pos_below)
                        / (((SELECT P FROM tot) - pos_below) + ((SELECT N FROM tot) - neg_below)) ELSE 0 END)
                   / (SELECT P FROM tot) END AS average_precision
  FROM cum
),
basic AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE readmit_30d = 1) AS positives,
         count(*) FILTER (WHERE readmit_30d = CAST(probability >= threshold AS INTEGER)) / count(*) AS accuracy,
         coalesce(2.0 * count(*) FILTER (WHERE readmit_30d = 1 AND probability >= threshold)
           / nullif(2 * count(*) FILTER (WHERE readmit_30d = 1 AND probability >= threshold)
                    + count(*) FILTER (WHERE readmit_30d <> 1 AND probability >= threshold)
                    + count(*) FILTER (WHERE readmit_30d = 1 AND probability < threshold), 0), 0) AS f1
  FROM scored
)
SELECT rows, positives, accuracy, f1, roc_auc, average_precision FROM basic, rank_metrics"""

# --- landed-table audits -----------------------------------------------
ENCOUNTER_CLASS_AUDIT = LANDED + """
SELECT ENCOUNTERCLASS AS raw_class, count(*) AS rows, coalesce(lower(ENCOUNTERCLASS) = 'inpatient', false) AS counts_as_inpatient
FROM landed_encounters GROUP BY ENCOUNTERCLASS"""
MONTHLY_ENCOUNTER_VOLUME = LANDED + f"""
SELECT month, lower(ENCOUNTERCLASS) AS encounter_class, count(*) AS encounters, count(DISTINCT PATIENT) AS patients,
       avg({_days(_ts('START'), _ts('STOP'))}) AS mean_duration_days
FROM landed_encounters GROUP BY month, lower(ENCOUNTERCLASS)"""

def _unparseable(table: str, col: str, kind: str) -> str:
    parsed = _date(col) if kind == "date" else _ts(col)
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, month, count(*) AS cells, "
        f"count(*) FILTER (WHERE ({parsed}) IS NULL) AS unparseable "
        f"FROM landed_{table} WHERE {col} IS NOT NULL GROUP BY month"
    )


UNPARSEABLE_DATES = LANDED + "\n" + "\nUNION ALL\n".join([
    _unparseable("patients", "BIRTHDATE", "date"), _unparseable("patients", "DEATHDATE", "date"),
    _unparseable("encounters", "START", "ts"), _unparseable("encounters", "STOP", "ts"),
    _unparseable("conditions", "START", "date"), _unparseable("conditions", "STOP", "date"),
    _unparseable("observations", "DATE", "ts"),
])

QUERIES = {
    "encounter_durations": ENCOUNTER_DURATIONS,
    "patient_age": PATIENT_AGE,
    "demographics": DEMOGRAPHICS,
    "encounter_stats": ENCOUNTER_STATS,
    "condition_counts": CONDITION_COUNTS,
    "qualifying_stays": QUALIFYING_STAYS,
    "next_admission": NEXT_ADMISSION,
    "readmission_events": READMISSION_EVENTS,
    "readmission_labels": READMISSION_LABELS,
    "build_patient_features": BUILD_PATIENT_FEATURES,
    "discharge_features": DISCHARGE_FEATURES,
    "latest_observations": LATEST_OBSERVATIONS,
    "label_distribution": LABEL_DISTRIBUTION,
    "require_two_classes": REQUIRE_TWO_CLASSES,
    "readmission_rate_by_group": READMISSION_RATE_BY_GROUP,
    "score_request_stream": SCORE_REQUESTS,
    "encounter_class_audit": ENCOUNTER_CLASS_AUDIT,
    "monthly_encounter_volume": MONTHLY_ENCOUNTER_VOLUME,
    "unparseable_dates": UNPARSEABLE_DATES,
    "hospital_episodes": HOSPITAL_EPISODES,
    "comorbidity_readmission": COMORBIDITY_READMISSION,
    "record_conflicts": RECORD_CONFLICTS,
}

# Queries whose reference SQL fixes a cutoff other than the latest month.
CUTOFFS = {}


def render(
    name: str,
    secret: str,
    today: str | _dt.date,
    cutoff: str | None = None,
    run_id: str | None = None,
    max_days: int = 365,
) -> str:
    """The reference SQL of ``name`` with its parameters filled in."""
    ipad, opad = _pads(secret)
    cutoff = cutoff or CUTOFFS.get(name)
    return (
        QUERIES[name]
        .replace("{ipad}", ipad)
        .replace("{opad}", opad)
        .replace("{today}", str(today))
        .replace("{max_days}", str(int(max_days)))
        .replace("{cutoff}", f"'{cutoff}'" if cutoff else "NULL")
        .replace("{run_id}", f"'{run_id}'" if run_id else "NULL")
    )
