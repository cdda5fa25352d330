"""Codes and string constants shared by the ledger, the endpoints and the remote services."""

from typing import NamedTuple

# Channels, keyed by the issuer's tipo_empresa_id: via an intermediary or direct to the authority.
OSE = "ose"
DIRECT = "direct"
CHANNELS = {1: OSE, 2: DIRECT}

# Document types: vouchers.tipo.
INVOICE = 1
RECEIPT = 3
CREDIT_NOTE = 7
DEBIT_NOTE = 8

# Maps the TYPE in a request name, or in a note's referencia, to vouchers.tipo.
TYPE_CODE_TO_TIPO = {1: INVOICE, 2: RECEIPT, 3: CREDIT_NOTE, 4: DEBIT_NOTE}

# Customer ID types: vouchers.tipo_documento_cliente.
ANONYMOUS_CUSTOMER = "0"
COMPANY_CUSTOMER = "6"

# States: vouchers.estado_id.
PENDING = 1
REJECTED = 2
SENT = 3
ERROR = 4
VOID_REQUESTED = 5
VOIDING = 6

# Allowed transitions from each state.
STATE_TRANSITIONS = {
    PENDING: (REJECTED, SENT, ERROR, VOID_REQUESTED),
    REJECTED: (ERROR, VOID_REQUESTED),
    SENT: (SENT, ERROR, VOID_REQUESTED),
    ERROR: (ERROR, VOID_REQUESTED),
    VOID_REQUESTED: (ERROR, VOID_REQUESTED, VOIDING),
    VOIDING: (ERROR, VOIDING),
}

# A retry moves a voucher from ERROR back to one of these states.
RETRY_STATES = (PENDING, SENT, VOIDING)

# Sub-states and fixed error messages: vouchers.mensaje_error.
INVOICE_ACCEPTED = "Aceptado"
SUMMARY_SENT = "Resumen_Enviado"
SUMMARY_ACCEPTED = "Resumen Aceptado"
VOID_SENT = "Anulando"
VOID_ACCEPTED = "Anulacion Aceptada"
UNKNOWN_VERDICT = "Excepcion"
POLL_FAILED = "No se pudo consultar el ticket"

# Remote service operations.
SEND_BILL = "sendBill"
SEND_SUMMARY = "sendSummary"
GET_STATUS = "getStatus"
OPERATIONS = (SEND_BILL, SEND_SUMMARY, GET_STATUS)

# Intake endpoints.
ISSUE = "issue"
CREDIT_SALE = "credit_sale"
VOID = "void"
VOID_PORTAL = "void_portal"
DOCUMENT_ENDPOINTS = (ISSUE, CREDIT_SALE)
VOID_ENDPOINTS = (VOID, VOID_PORTAL)

# Acknowledgement messages returned by the endpoints.
WRONG_METHOD_ACK = "ERROR METODO DE ENVIO INCORRECTO"
DOCUMENT_ACKS = {DIRECT: "Proceso-Aceptado", OSE: "Procesando OSE"}
VOID_ACKS = {DIRECT: "Por Anular", OSE: "Anulado OSE"}


class Route(NamedTuple):
    """Routing rule that maps a request's channel, endpoint and TYPE code to a document kind."""

    channel: str
    endpoint: str
    type_code: int
    doc_kind: str
    tipo: int
    wants_pdf: bool

    @property
    def ack(self) -> str:
        acks = VOID_ACKS if self.endpoint in VOID_ENDPOINTS else DOCUMENT_ACKS
        return acks[self.channel]


# All supported combinations. Any other is rejected.
ROUTES = (
    Route(DIRECT, ISSUE, 1, "invoice", INVOICE, True),
    Route(DIRECT, ISSUE, 2, "receipt", RECEIPT, True),
    Route(DIRECT, ISSUE, 3, "credit_note", CREDIT_NOTE, True),
    Route(DIRECT, CREDIT_SALE, 1, "credit_invoice", INVOICE, False),
    Route(DIRECT, CREDIT_SALE, 2, "receipt", RECEIPT, True),
    Route(DIRECT, VOID, 1, "void_invoice", INVOICE, False),
    Route(DIRECT, VOID, 2, "void_receipt", RECEIPT, False),
    Route(DIRECT, VOID_PORTAL, 1, "void_invoice", INVOICE, False),
    Route(DIRECT, VOID_PORTAL, 3, "void_receipt", RECEIPT, False),
    Route(OSE, ISSUE, 1, "invoice", INVOICE, True),
    Route(OSE, ISSUE, 2, "receipt", RECEIPT, True),
    Route(OSE, ISSUE, 3, "credit_note", CREDIT_NOTE, True),
    Route(OSE, ISSUE, 4, "debit_note", DEBIT_NOTE, True),
    Route(OSE, CREDIT_SALE, 1, "credit_invoice", INVOICE, True),
    Route(OSE, VOID, 1, "void_invoice", INVOICE, False),
    Route(OSE, VOID, 2, "void_receipt", RECEIPT, False),
    Route(OSE, VOID_PORTAL, 1, "void_invoice", INVOICE, False),
    Route(OSE, VOID_PORTAL, 3, "void_receipt", RECEIPT, False),
)
