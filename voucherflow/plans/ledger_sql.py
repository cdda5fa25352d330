"""DuckDB reference queries for the ledger jobs and the update feed reports."""

from voucherflow.plans.shared_sql import LEDGER, total

LOAD_LEDGER = f"""
WITH {LEDGER}
SELECT id, empresa_id, ruc, channel, tipo, serie, correlativo, fecha_emision, total, estado_id,
       mensaje_error, count(comprobante_id) AS n_amounts,
       {total("total_gravada")} AS total_gravada, {total("total_exonerada")} AS total_exonerada,
       {total("total_inafecta")} AS total_inafecta, {total("total_igv")} AS total_igv
FROM ledger LEFT JOIN amounts ON comprobante_id = id GROUP BY ALL"""

LAST_WRITTEN_VALUES = ", ".join(
    f"""coalesce(last(u.{name} ORDER BY seq) FILTER (u.{name} IS NOT NULL), any_value(v.{name}))
        AS {name}"""
    for name in "estado_id mensaje_error n_ticket ruta_xml ruta_cdr fecha_anulacion".split()
)

APPLY_VOUCHER_UPDATES = f"""
SELECT id, empresa_id, {LAST_WRITTEN_VALUES}, count(DISTINCT seq) AS n_writes
FROM vouchers v LEFT JOIN voucher_updates u USING (empresa_id, id) GROUP BY id, empresa_id"""

VOUCHER_STATUS_HISTORY = """
WITH steps AS (
    SELECT id, estado_id, mensaje_error, seq, written_at
    FROM voucher_updates SEMI JOIN vouchers USING (empresa_id, id)
    UNION
    SELECT id, estado_id, mensaje_error, NULL, NULL
    FROM vouchers SEMI JOIN voucher_updates USING (empresa_id, id)
),
filled AS (
    SELECT id, last_value(estado_id IGNORE NULLS) OVER so_far AS estado_id,
           last_value(mensaje_error IGNORE NULLS) OVER so_far AS mensaje_error, seq, written_at
    FROM steps WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)
),
versions AS (
    SELECT * FROM filled WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)
    QUALIFY seq IS NULL OR estado_id IS DISTINCT FROM lag(estado_id) OVER so_far
        OR mensaje_error IS DISTINCT FROM lag(mensaje_error) OVER so_far
)
SELECT id, (row_number() OVER so_far)::INTEGER AS version_no, estado_id, mensaje_error, seq,
       written_at AS valid_from, lead(written_at) OVER so_far AS valid_to
FROM versions WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)"""

TRANSITION_AUDIT = """
SELECT empresa_id, from_state, to_state,
       concat(from_state, '>', to_state) IN ('1>2', '1>3', '1>4', '1>5', '2>4', '2>5', '4>4', '4>5',
           '3>3', '3>4', '3>5', '5>4', '5>5', '5>6', '6>4', '6>6') AS allowed,
       count(*) AS n_writes, count(DISTINCT id) AS n_vouchers, min(seq) AS first_seq
FROM (
    SELECT empresa_id, id, seq, u.estado_id AS to_state,
           coalesce(lag(u.estado_id) OVER (PARTITION BY id ORDER BY seq), v.estado_id, 0) from_state
    FROM (SELECT DISTINCT * FROM voucher_updates WHERE estado_id IS NOT NULL) u
    JOIN vouchers v USING (empresa_id, id)
)
GROUP BY ALL"""

DAILY_STATE_COUNTS = f"""
WITH days AS (SELECT *, DATE '2024-11-01' + unnest(range(7))::INTEGER AS as_of FROM vouchers),
states AS (
    SELECT as_of, v.empresa_id, coalesce(u.estado_id, v.estado_id, 0) AS estado_id, total
    FROM days v LEFT JOIN voucher_updates u ON u.empresa_id = v.empresa_id AND u.id = v.id
        AND u.estado_id IS NOT NULL AND epoch_us(written_at) < epoch_us(as_of + INTERVAL 29 HOUR)
    QUALIFY row_number() OVER (PARTITION BY v.id, as_of ORDER BY seq DESC) = 1
)
SELECT as_of, empresa_id, estado_id, count(*) AS n_vouchers, {total("total")} AS total
FROM states GROUP BY ALL"""
