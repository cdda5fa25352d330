"""Synthetic tables in which nearly every row is an edge case.

Values are drawn from small pools of edge cases, some deliberately corrupted, so that keys collide,
timestamps tie and every branch of the business rules is exercised many times.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random
from zipfile import ZIP_DEFLATED, ZIP_STORED

from tests.builders import soap_envelope, issuer, build_zip

ISSUER_RUCS = [f"2000000000{n}" for n in range(1, 7)]
UNKNOWN_RUC = "20999999999"
ISSUER_IDS = [1] * 6 + [2] * 6 + [3, 3, 4, 5, 6, 99]
ENDPOINTS = ["issue", "issue", "credit_sale", "void", "void_portal"]
OPERATIONS = ["sendBill", "sendSummary", "getStatus"]
FIRST_REQUEST_TIME = datetime(2024, 10, 30, tzinfo=UTC)
SERIES = ["F001"] * 6 + ["f001", "B1"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    ' D\'Ñu & "Co" <S.A.> ',
    "a\x01b\r\nc\ufffe",
    "& &  &amp; ]]>",
    "Árbol\xa0\U0001f600 ",
    "null",
]
MONEY_VALUES = [
    None,
    *map(Decimal, "0 0.01 0.02 -5.50 18 100 118 118.01 9999999999999999.99".split()),
]
LEDGER_TIMES = [
    None,
    datetime(2023, 10, 2),
    datetime(2024, 8, 31, 23, 59, 59),
    datetime(2024, 9, 1),
    datetime(2024, 10, 1, 23, 59, 59, 999999),
    *[datetime(2024, 10, day) for day in (2, 2, 8, 9, 16, 23, 24, 29, 30, 31)],
    datetime(2025, 1, 1),
]
STATES = [
    *[(1, None)] * 8,
    *[
        (3, "Resumen_Enviado"),
        (3, None),
        (5, None),
        (5, "Resumen Aceptado"),
        (6, "Anulando"),
    ]
    * 2,
    *[(3, message) for message in ("", "Aceptado", "resumen_enviado")],
    *[
        (4, message)
        for message in (None, " 0109 ", "Nodo 12 CAÍDO", "nodo 7 caÍdo", "12\n", "٣")
    ],
    *[(6, message) for message in (None, "Anulando ", "Anulacion Aceptada")],
    (2, "2017"),
    (5, ""),
    (0, "Anulando"),
    (None, "Resumen_Enviado"),
]
TICKETS = [None, "", "9", "10", "a<&>\r", " 9", "é", *map(str, range(20, 30))]

BASE64_SAMPLES = [
    "UEs=",
    "UE\r\n s=",
    "UEsDBA==",
    "",
    " \n",
    "UEs",
    "U=Es",
    "U===",
    "UEs=\x0c",
    "UE-_",
]
SOAP_FRAGMENTS = [
    "",
    "<faultstring>Cupo 5 &amp; más</faultstring>",
    "<faultstring></faultstring>",
    "<faultstring/>",
    "<Faultstring>other case</Faultstring>",
    "<x:message lang='es'> no ticket,\nno content </x:message>",
    "<message>first</message><message>second</message>",
    "<ticket />",
    "<ticket kind='a'/>",
    "<tickets>1</tickets><contentType>zip</contentType>",
]
PAYLOAD_VALUES = {
    "fecha_emision": [
        *["2024-10-20 12:00:00", "2024-10-31 23:59:59", "0001-01-01 00:00:00"] * 2,
        *[
            "2024-02-30 10:00:00",
            "2024-10-20 24:00:00",
            "2024-10-20T12:00:00",
            "2024-10-20",
        ],
        *["0000-01-01 00:00:00", "2024-10-20 12:00:60", "1582-10-10 00:00:00"],
    ],
    "total": [
        "118",
        "-0.5",
        "1.234",
        "1,5",
        "+1",
        "1e2",
        ".5",
        "5.",
        "9" * 16 + ".99",
        "9" * 17,
    ],
    "total_igv": ["18.00", "", " 3 ", "-0"],
    "total_gravada": ["100", "x"],
    "Total": ["7"],
    "documento_cliente": ["D'Ñu", "", 'a"\\b', "\x00\x1f"],
    "motivo_de_baja": ["Error", "", "dañado"],
    "item": ["Tubo (1/2\\);2;3.50", "sin cifras", ""],
    "cuota": [
        "2024-11-19;59.00",
        "2024-12-19;59",
        "2024-02-30;1",
        "mañana",
        "2025-01-01;x;1",
    ],
    "": ["no key"],
}
INVALID_UTF8 = [
    b"\xff",
    b"\xc3",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    vouchers = [_random_voucher(rng, voucher_id) for voucher_id in range(1, 1201)]
    # Add a backlog of pending vouchers for the intermediary (OSE) so that its limit is reached.
    vouchers += [
        _random_voucher(rng, voucher_id, empresa_id=2) | {"estado_id": 1}
        for voucher_id in range(1201, 1401)
    ]
    voucher_ids = [row["id"] for row in vouchers] + [1401, 1402]
    rows_by_table = {
        "issuers": [
            _random_issuer(rng, issuer_id, issuer_type)
            for issuer_id, issuer_type in enumerate([2, 1, 2, 1, None, 3], 1)
        ],
        "void_counters": [
            {"ruc": ruc, "last_no": last_no}
            for ruc, last_no in [
                (ISSUER_RUCS[0], 41),
                (ISSUER_RUCS[1], None),
                (ISSUER_RUCS[3], -2),
                (UNKNOWN_RUC, 7),
            ]
        ],
        "vouchers": vouchers,
        "amounts": _add_duplicates(
            rng, [_random_amount(rng, rng.choice(voucher_ids)) for _ in voucher_ids]
        ),
        "requests": _add_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(1, 1501)]
        ),
        "responses": _add_duplicates(
            rng, [_random_response(rng, response_id) for response_id in range(1, 1501)]
        ),
        "artifacts": [
            {"path": path, "content": _random_file_content(rng, path)}
            for ruc in ISSUER_RUCS
            for path in _artifact_paths(ruc)
            if rng.random() < 0.8
        ],
        "voucher_updates": _add_duplicates(
            rng,
            [
                _random_ledger_write(rng, seq, rng.choice(vouchers[:80]))
                for seq in range(1, 601)
            ],
        ),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _usual_or_edge_case(rng: Random, default, *edge_cases):
    return default if rng.random() < 0.9 else rng.choice(edge_cases)


def _random_timestamp(rng: Random, start: datetime, n_steps: int) -> datetime:
    """Return a random timestamp within one microsecond of a five-minute boundary."""
    return start + timedelta(
        minutes=5 * rng.randrange(n_steps), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _artifact_paths(ruc: str) -> list[str]:
    names = [f"{n}.{extension}" for n in range(8) for extension in ("xml", "zip")]
    names += [
        "plain",
        "a.b.ZIP",
        "a&b .xml",
        ".xml",
        "../1.xml",
        "R-1.zip",
        "R-2.zip",
        "R-3.xml",
    ]
    names += [f"{ruc}-RC-20241031-{n}.xml" for n in ("7", f"0{ruc[-1]}5", "1234567890")]
    names += [f"{ruc}-RC-20241030-99.xml", f"{UNKNOWN_RUC}-RC-20241031-98.xml"]
    names += [f"anulaciones/{ruc}-RA-20241001-{n}.xml" for n in range(3)]
    return [f"{ruc}/{name}" for name in names]


def _path(rng: Random, ruc: str) -> str | None:
    return _usual_or_edge_case(
        rng,
        rng.choice(_artifact_paths(ruc)),
        None,
        "",
        f"{ISSUER_RUCS[0]}/1.xml",
        "lost.xml",
    )


def _random_issuer(rng: Random, issuer_id: int, issuer_type: int | None) -> dict:
    columns = (
        "razon_social nombre_comercial ubigeo departamento provincia distrito direccion"
    )
    profile = dict(zip(columns.split(), rng.sample(EDGE_CASE_TEXTS, 7)))
    return issuer(issuer_id, ISSUER_RUCS[issuer_id - 1], issuer_type, **profile)


def _random_voucher(
    rng: Random, voucher_id: int, empresa_id: int | None = None
) -> dict:
    empresa_id = empresa_id or rng.choice(ISSUER_IDS)
    ruc = ISSUER_RUCS[(empresa_id - 1) % len(ISSUER_RUCS)]
    estado_id, mensaje_error = rng.choice(STATES)
    return {
        "id": voucher_id,
        "empresa_id": empresa_id,
        "tipo": _usual_or_edge_case(rng, rng.choice([1, 3]), 7, 8, 9, None),
        "serie": _usual_or_edge_case(rng, rng.choice(SERIES), None, "", "F001 ", "<&>"),
        "correlativo": _usual_or_edge_case(rng, rng.randrange(40), None, -3, 10**17),
        "fecha_emision": rng.choice(LEDGER_TIMES),
        "fecha_anulacion": rng.choice([None, rng.choice(LEDGER_TIMES)]),
        "tipo_documento_cliente": rng.choice([None, "0", "1", "6", '"']),
        "documento_cliente": rng.choice([*EDGE_CASE_TEXTS, UNKNOWN_RUC]),
        "total": rng.choice(MONEY_VALUES),
        "estado_id": estado_id,
        "mensaje_error": mensaje_error,
        "n_ticket": rng.choice([None, rng.choice(TICKETS), rng.choice(TICKETS)]),
        "ruta_xml": _path(rng, ruc),
        "ruta_cdr": rng.choice(
            [None, "", f"{ruc}/R-{voucher_id % 2 + 1}.zip", _path(rng, ruc)]
        ),
    }


def _random_amount(rng: Random, comprobante_id: int) -> dict:
    columns = ("total_gravada", "total_exonerada", "total_inafecta", "total_igv")
    totals = {
        column: rng.choice([None, rng.choice(MONEY_VALUES)]) for column in columns
    }
    return {"comprobante_id": comprobante_id} | totals


def _random_document_id(rng: Random, type_codes: list[str], n_numbers: int) -> str:
    number = rng.choice(["%d", "%08d"]) % rng.randrange(n_numbers)
    return "-".join(
        [
            _usual_or_edge_case(rng, rng.choice(type_codes), "0", "5", "99", "001"),
            _usual_or_edge_case(rng, rng.choice(SERIES), "Ñ1", "F_1", ""),
            _usual_or_edge_case(rng, number, "9" * 18, "9" * 19, "1x", "١"),
        ]
    )


def _random_payload(rng: Random) -> bytes:
    fields = []
    for key in rng.choices(list(PAYLOAD_VALUES), k=rng.randrange(12)):
        fields += [
            _usual_or_edge_case(rng, key, f" {key}\r\n"),
            rng.choice(PAYLOAD_VALUES[key]),
        ]
    fields += ["referencia", _random_document_id(rng, ["1", "02", "3", "03", "4"], 12)]
    text = "|".join(fields) + rng.choice(
        ["|", "|", "", "| \n", "||", "|total", "|total|"]
    )
    data = text.encode(rng.choice(["utf-8", "latin-1"]), "replace")
    offset = rng.randrange(len(data))
    corrupted = data[:offset] + rng.choice(INVALID_UTF8) + data[offset:]
    return _usual_or_edge_case(
        rng, data, corrupted, corrupted, b"", b"|", b" ", b"|" + data
    )


def _random_request(rng: Random, request_id: int) -> dict:
    endpoint = _usual_or_edge_case(rng, rng.choice(ENDPOINTS), "Issue", "issue")
    ruc = rng.choice([ISSUER_RUCS[0], ISSUER_RUCS[1], rng.choice(ISSUER_RUCS)])
    is_note = endpoint == "issue" and rng.random() < 0.5
    type_codes, n_numbers = (
        (["3", "04"], 12) if is_note else (["1", "01", "02", "3"], 70)
    )
    document_id = _random_document_id(rng, type_codes, n_numbers)
    prefix = _usual_or_edge_case(
        rng, "A-" if "void" in endpoint else "", "", "A-", "7b-"
    )
    filename = f"{prefix}{_usual_or_edge_case(rng, ruc, ISSUER_RUCS[0], UNKNOWN_RUC)}-{document_id}.txt"
    payload = _random_payload(rng)
    split_offset = rng.choice(
        [len(payload), len(payload), rng.randint(0, len(payload))]
    )
    return {
        "request_id": request_id,
        "received_at": _random_timestamp(rng, FIRST_REQUEST_TIME, 400),
        "channel": _usual_or_edge_case(
            rng, rng.choice(["direct", "ose"]), "OSE", "direct"
        ),
        "endpoint": endpoint,
        "method": _usual_or_edge_case(rng, "POST", "GET", "post", "POST"),
        "ruc": _usual_or_edge_case(rng, ruc, None, UNKNOWN_RUC, f"{ruc} "),
        "nombre": _usual_or_edge_case(
            rng,
            filename,
            None,
            "",
            ".txt",
            filename.upper(),
            filename + "\n",
            " " + filename,
        ),
        "texto": _usual_or_edge_case(rng, payload[:split_offset], None, payload),
        "texto_2": payload[split_offset:] or rng.choice([None, b""]),
        "motivo_anulacion": rng.choice([*EDGE_CASE_TEXTS, "a|b"]),
    }


def _random_soap_body(rng: Random) -> str | None:
    encoded = rng.choice(BASE64_SAMPLES)
    ticket = rng.choice(TICKETS[1:])
    response_elements = [
        f"<applicationResponse>{encoded}</applicationResponse>",
        f'<b:content kind="zip">{encoded}</b:content>',
        f"<ticket\n>{ticket}</ticket>",
    ]
    fragments = rng.sample(response_elements, rng.randrange(4)) + rng.sample(
        SOAP_FRAGMENTS, 2
    )
    body = soap_envelope("".join(rng.sample(fragments, len(fragments))))
    malformed_bodies = (
        None,
        "",
        "<html>502</html>",
        "<ticket></Envelope>",
        "/Envelope>",
    )
    return _usual_or_edge_case(
        rng, body, body[:-3], body + " \r\n", body + ".", *malformed_bodies
    )


def _random_response(rng: Random, response_id: int) -> dict:
    issuer_index = rng.choice([0, 1, rng.randrange(len(ISSUER_RUCS))])
    cdr_codes = [
        "0",
        "0",
        "000",
        "2000",
        "03999",
        "1999",
        "4000",
        "0\n",
        " 0",
        "",
        None,
        "0" * 30,
    ]
    return {
        "response_id": response_id,
        "received_at": _random_timestamp(rng, FIRST_REQUEST_TIME, rng.choice([9, 900])),
        "ruc": _usual_or_edge_case(
            rng, ISSUER_RUCS[issuer_index], UNKNOWN_RUC, ISSUER_RUCS[0]
        ),
        "channel": _usual_or_edge_case(
            rng, ["direct", "ose"][issuer_index % 2], "direct", "ose", "other"
        ),
        "operation": _usual_or_edge_case(rng, rng.choice(OPERATIONS), "ping"),
        "ruta_xml": _path(rng, ISSUER_RUCS[issuer_index]),
        "n_ticket": rng.choice(TICKETS),
        "body": _random_soap_body(rng),
        "success": rng.choice([True, True, True, False, None]),
        "error_code": rng.choice([None, "", "0109"]),
        "reply_ticket": rng.choice(TICKETS),
        "cdr_code": rng.choice(cdr_codes),
        "cdr_notes": rng.choice([None, [], [None], [""], ["a", None, "b"]]),
        "cdr_zip": rng.choice([None, b"", rng.randbytes(5), rng.randbytes(90)]),
    }


def _random_file_content(rng: Random, path: str) -> bytes:
    def build_element(tag: str, *texts: str) -> str:
        text = rng.choice(texts)
        return _usual_or_edge_case(
            rng, f"<{tag}>{text}</{tag}>", "", f"<{tag}/>", f"<{tag}> {text}</{tag}>"
        )

    def build_line() -> str:
        number = f"F001-{rng.randrange(40)}"
        return build_element("Numero", number) + build_element(
            "Total", "118", "0.0", "x"
        )

    if "-RC-" in path:
        root = "Resumen"
        children = "".join(
            f"<Linea>{build_line()}</Linea>" for _ in range(rng.randrange(90))
        )
    elif "/R-" in path:
        root = "Constancia"
        children = (
            build_element("Codigo", "0", "2500", "98")
            + build_element("Nota", "a &amp; é") * 2
        )
    else:
        root = "Documento"
        children = build_line() + build_line()
    xml = f'<?xml version="1.0" encoding="UTF-8"?><{root}>{children}</{root}>'.encode()
    if path.endswith(".zip"):
        compression = rng.choice([ZIP_STORED, ZIP_DEFLATED])
        archive = build_zip(compression, a_txt=b"", b_xml=xml, c_xml=b"<c/>")
        invalid_archives = (
            xml,
            archive[:-9],
            build_zip(a_txt=xml),
            archive.replace(b"F0", b"G0"),
        )
        return _usual_or_edge_case(rng, archive, *invalid_archives)
    return _usual_or_edge_case(rng, xml, b"", xml[:-4], xml + b"x", b"<Otro/>")


def _random_ledger_write(rng: Random, seq: int, target_voucher: dict) -> dict:
    def choose_or_none(*values):
        return rng.choice([None, rng.choice(values)])

    local_midnight = datetime(2024, 11, 1, 5, tzinfo=UTC) + timedelta(
        days=rng.randrange(-1, 9)
    )
    return {
        "seq": seq,
        "written_at": _random_timestamp(rng, local_midnight, 2),
        "empresa_id": _usual_or_edge_case(rng, target_voucher["empresa_id"], 77),
        "id": _usual_or_edge_case(rng, target_voucher["id"], 9999),
        "estado_id": rng.choice([None, None, *range(1, 8)]),
        "mensaje_error": choose_or_none("", "Anulando", "anulando"),
        "n_ticket": choose_or_none("", "9"),
        "ruta_xml": choose_or_none("", "a.xml"),
        "ruta_cdr": choose_or_none("", "a.zip"),
        "fecha_anulacion": choose_or_none(*LEDGER_TIMES),
    }
