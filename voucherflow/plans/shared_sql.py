"""DuckDB table expressions that the SQL statements of several results share.

The SQL is a second, deliberately plain statement of each result: one window where the jobs slice
and carry, recursion where they use a closed form. It shares no code or constant with the jobs.
"""

LEDGER = """
ledger AS (
    SELECT v.*, i.ruc,
           CASE i.tipo_empresa_id WHEN 1 THEN 'ose' WHEN 2 THEN 'direct' END AS channel,
           regexp_extract(coalesce(v.ruta_xml, ''), '[^/]*$') AS file_name,
           regexp_replace(file_name, '[.][^.]*$', '') AS file_stem
    FROM vouchers v JOIN issuers i ON i.id = v.empresa_id
)"""

NAMED_REQUESTS = """
named AS (
    SELECT * EXCLUDE (part),
           nullif(part.r, '') AS name_ruc, try_cast(part.t AS INTEGER) AS type_code,
           nullif(part.s, '') AS serie, try_cast(part.n AS BIGINT) AS correlativo
    FROM (
        SELECT *, CASE
            WHEN endpoint IN ('issue', 'credit_sale') THEN regexp_extract(nombre,
                '^([0-9]{11})-([0-9]{1,2})-([A-Za-z0-9]+)-([0-9]{1,18})[.]txt$',
                ['r', 't', 's', 'n'])
            WHEN endpoint IN ('void', 'void_portal') THEN regexp_extract(nombre,
                '^[A-Za-z0-9]+-([0-9]{11})-([0-9]{1,2})-([A-Za-z0-9]+)-([0-9]{1,18})[.]txt$',
                ['r', 't', 's', 'n'])
            END AS part
        FROM (SELECT DISTINCT * FROM requests)
    )
)"""

# In hex: a well-formed UTF-8 sequence, and the start of one, which is replaced as a whole.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_VALID_SEQUENCE = (
    f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].){_UTF8_CONTINUATION_BYTE}"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
)
_UTF8_INVALID_SEQUENCE = f"E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.)(?:{_UTF8_CONTINUATION_BYTE})?|.."

PAYLOAD_TEXTS = f"""
decoded AS (
    SELECT *, CASE
        WHEN endpoint = 'issue' THEN list_transform(
            regexp_extract_all(bytes, '..'), lambda b: chr(('0x' || b)::INTEGER))
        ELSE list_transform(
            regexp_extract_all(bytes, '(?:{_UTF8_VALID_SEQUENCE})+|{_UTF8_INVALID_SEQUENCE}'),
            lambda b: decode(unhex(if(regexp_full_match(b, '(?:{_UTF8_VALID_SEQUENCE})+'), b, 'EFBFBD'))))
        END AS characters
    FROM (
        SELECT DISTINCT request_id, endpoint, channel, motivo_anulacion, concat(
            hex(texto), if(endpoint = 'credit_sale' AND channel = 'direct', hex(texto_2), '')
        ) AS bytes
        FROM requests
    )
),
texts AS (
    SELECT request_id, CASE endpoint
        WHEN 'credit_sale' THEN replace(text, '''', '')
        WHEN 'void_portal' THEN concat(
            text, if(channel = 'direct', ' ', ''), 'motivo_de_baja|', motivo_anulacion, '|')
        ELSE text END AS payload_text
    FROM (SELECT *, coalesce(array_to_string(characters, ''), '') AS text FROM decoded)
)"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13)"

PAYLOAD_PAIRS = f"""{PAYLOAD_TEXTS},
pieces AS (
    SELECT request_id, if(cut[-1] = '', cut[:-2], cut) AS pieces
    FROM (
        SELECT request_id,
               list_transform(string_split(payload_text, '|'), lambda p: trim(p, {WHITE_SPACE})) cut
        FROM texts
    )
),
pairs AS (
    SELECT request_id, n::INTEGER AS pair_no,
           pieces[2 * n - 1] AS pair_key, pieces[2 * n] AS pair_value,
           n = max(n) OVER (PARTITION BY request_id, pieces[2 * n - 1]) AS is_last
    FROM (SELECT *, unnest(generate_series(1, (len(pieces) + 1) // 2)) AS n FROM pieces)
)"""


def parse_money_sql(text: str) -> str:
    spelling = "-?[0-9]{1,16}([.][0-9]{1,2})?"
    return f"try_cast(if(regexp_full_match({text}, '{spelling}'), {text}, NULL) AS DECIMAL(18,2))"


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,2)"


def _payload_field_sql(key: str) -> str:
    return f"max(pair_value) FILTER (pair_key = '{key}')"


PAYLOAD_FIELDS = f"""{PAYLOAD_PAIRS},
fields AS (
    SELECT request_id,
           try_cast(nullif(regexp_extract({_payload_field_sql("fecha_emision")},
               '^(?:[1-9]...|.[1-9]..|..[1-9].|...[1-9])-[0-9][0-9]-[0-9][0-9]'
               || ' (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'), '') AS TIMESTAMP) fecha_emision,
           {_payload_field_sql("tipo_documento_cliente")} AS tipo_documento_cliente,
           {_payload_field_sql("documento_cliente")} AS documento_cliente,
           {parse_money_sql(_payload_field_sql("total"))} AS total,
           {parse_money_sql(_payload_field_sql("total_gravada"))} AS total_gravada,
           {parse_money_sql(_payload_field_sql("total_exonerada"))} AS total_exonerada,
           {parse_money_sql(_payload_field_sql("total_inafecta"))} AS total_inafecta,
           {parse_money_sql(_payload_field_sql("total_igv"))} AS total_igv,
           {_payload_field_sql("motivo_de_baja")} AS motivo_de_baja,
           {_payload_field_sql("referencia")} AS referencia
    FROM pairs WHERE is_last GROUP BY request_id
)"""


def _xml_element_sql(name: str) -> str:
    pattern = rf"(?s)<(?:[^\s<>/:!?]+:)?{name}(?:\s|\s[^>]*[^/>])?>(.*?)</"
    return f"if(complete, regexp_extract_all(body, '{pattern}', 1)[1], NULL)"


REPLIES = rf"""
parsed AS (
    SELECT *, {_xml_element_sql("faultstring")} AS fault, {_xml_element_sql("message")} AS message,
           {_xml_element_sql("ticket")} AS ose_ticket,
           if(operation = 'getStatus', {_xml_element_sql("content")}, {_xml_element_sql("applicationResponse")})
               AS cdr_b64
    FROM (
        SELECT DISTINCT *,
               coalesce(regexp_matches(body, '</(?:[^\s<>/:!?]+:)?Envelope>[ \t\r\n]*$'), false)
                   AS complete
        FROM responses
    )
),
replies AS (
    SELECT *, if(operation = 'getStatus', n_ticket, ruta_xml) AS subject,
           CASE WHEN operation NOT IN ('sendBill', 'sendSummary', 'getStatus') THEN NULL
                WHEN channel = 'direct' THEN success
                WHEN channel = 'ose' AND complete THEN CASE operation
                    WHEN 'sendBill' THEN fault IS NULL
                    WHEN 'sendSummary' THEN ose_ticket IS NOT NULL
                    ELSE cdr_b64 IS NOT NULL END
           END AS succeeded,
           coalesce(if(channel = 'direct', reply_ticket, ose_ticket), '') AS ticket,
           coalesce(if(channel = 'direct', error_code, message), '') AS error_text,
           try_cast(regexp_extract(cdr_code, '^0*([0-9]+)$', 1) AS BIGINT) AS code,
           CASE WHEN NOT succeeded THEN 4 WHEN channel = 'ose' OR code = 0 THEN 3
                WHEN code BETWEEN 2000 AND 3999 THEN 2 ELSE 4 END AS bill_state,
           regexp_replace(cdr_b64, '[ \t\r\n]', '', 'g') AS packed,
           regexp_full_match(packed, '[A-Za-z0-9+/]*={{0,2}}') AND length(packed) % 4 = 0
               AS is_base64
    FROM parsed
),
latest AS (
    SELECT * FROM replies WHERE succeeded IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ruc, channel, operation, subject
        ORDER BY received_at DESC, response_id DESC) = 1
)"""

TICKETS = f"""{REPLIES},
tickets AS (
    SELECT ruc, channel, ticket AS n_ticket, min(received_at) AS issued_at
    FROM replies WHERE operation = 'sendSummary' AND succeeded AND ticket <> '' GROUP BY ALL
)"""

SUMMARY_LINES = f"""{LEDGER},
lines AS (
    SELECT l.*, l.fecha_emision::DATE AS issue_date, a.* EXCLUDE (comprobante_id),
           (29 + dense_rank() OVER (PARTITION BY ruc ORDER BY l.fecha_emision::DATE))::INTEGER
               AS summary_no
    FROM ledger l JOIN amounts a ON a.comprobante_id = l.id
    WHERE channel = 'direct' AND tipo = 3 AND estado_id = 1 AND fecha_emision IS NOT NULL
)"""
