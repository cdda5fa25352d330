"""DuckDB reference query for the write guard. Validates each voucher's writes sequentially."""

_COLUMNS = "estado_id fecha_anulacion mensaje_error n_ticket ruta_cdr ruta_xml".split()
_OLD_VALUES_SQL = ", ".join(f"s.{name} AS old_{name}" for name in _COLUMNS)
_NEW_VALUES_SQL = ", ".join(
    f"coalesce(if(verdict = 'applied', {c}, NULL), old_{c})" for c in _COLUMNS
)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(w.{name} IS NOT NULL AND w.{name} IS DISTINCT FROM s.{name}, ['{name}'], [])"
    for name in _COLUMNS
)

GUARD_LEDGER_WRITES = f"""
WITH RECURSIVE
writes AS (SELECT DISTINCT * FROM voucher_updates),
matched AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM writes SEMI JOIN vouchers USING (empresa_id, id)
),
steps AS (
    SELECT id, 0::BIGINT AS n, NULL::BIGINT AS seq, '' AS outcome, []::VARCHAR[] AS changed,
           NULL::INTEGER AS state_before, {", ".join(_COLUMNS)}
    FROM vouchers
    UNION ALL
    SELECT id, n, seq, verdict, if(verdict = 'applied', differing, []), old_estado_id, {_NEW_VALUES_SQL}
    FROM (
        SELECT w.*, {_OLD_VALUES_SQL}, flatten([{_CHANGED_COLUMNS_SQL}]) AS differing, CASE
            WHEN s.outcome IN ('forbidden', 'held') THEN 'held'
            WHEN list_contains(differing, 'estado_id')
                AND concat(s.estado_id, '>', w.estado_id) NOT IN ('1>2', '1>3', '1>4', '1>5', '2>4',
                    '2>5', '3>4', '3>5', '4>1', '4>3', '4>5', '4>6', '5>4', '5>6', '6>4')
                THEN 'forbidden'
            WHEN len(differing) = 0 THEN 'unchanged' ELSE 'applied' END AS verdict
        FROM steps s JOIN matched w ON w.id = s.id AND w.n = s.n + 1
    )
),
ends AS (FROM steps QUALIFY n = max(n) OVER (PARTITION BY id))
SELECT w.seq, w.id,
       coalesce(s.outcome, if(w.id IN (SELECT id FROM vouchers), 'wrong_issuer', 'no_voucher'))
           AS outcome,
       coalesce(s.changed, []) AS changed_columns, s.state_before,
       e.estado_id AS published_state, e.mensaje_error AS published_message
FROM writes w LEFT JOIN steps s ON s.seq = w.seq LEFT JOIN ends e ON e.id = s.id"""
