"""An endpoint for an ERP whose bulk import methods are called over XML-RPC."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from urllib.parse import urlsplit
from xmlrpc import client

from rowferry.sinks.endpoint import (
    Call,
    CallFailedError,
    LoginRefused,
    Record,
    Reply,
    Send,
)

# The target's model and bulk import method for each entity.
IMPORT_METHODS = {
    "companies": ("res.partner", "import_bulk_companies"),
    "addresses": ("res.partner", "import_bulk_addresses"),
    "properties": ("site.site", "import_bulk_site_properties"),
    "individuals": ("res.partner", "import_bulk_individuals"),
    "opportunities": ("crm.lead", "import_bulk_opportunity"),
    "site_surveys": ("site.survey", "import_bulk_site_surveys"),
    "leads": ("crm.lead", "import_bulk_leads_client"),
    "lead_persons": ("crm.lead", "import_bulk_leads_person"),
    "lead_services": ("crm.lead", "import_bulk_leads_services_interested"),
    "lead_history": ("custom.notes", "import_bulk_notes_leads"),
    "sale_orders": ("sale.order", "import_bulk_sale_orders"),
    "order_lines": ("sale.order", "import_proposal_catalog_items"),
}

_RECORDS_PER_WRITE = 100


@dataclass(frozen=True)
class XmlRpcEndpoint:
    """Sends each batch to its entity's import method.

    The password is read from the environment variable named by ``password_variable`` in each
    process that connects, so it never appears in a query plan, a pickled task or a log.
    ``timeout`` is the socket timeout in seconds, after which an unresponsive call fails.
    """

    url: str
    database: str
    user: str
    password_variable: str = "ROWFERRY_PASSWORD"
    timeout: float = 600.0
    methods: Mapping[str, tuple[str, str]] = field(
        default_factory=IMPORT_METHODS.copy, repr=False
    )

    @property
    def target(self) -> str:
        """The database and its host."""
        return f"{self.database} at {urlsplit(self.url).hostname}"

    def connect(self) -> Send:
        """Authenticate and return a send function, or raise ``LoginRefused``."""
        password = os.environ.get(self.password_variable)
        if not password:
            raise LoginRefused(
                f"the environment variable {self.password_variable} is not set"
            )
        base_url = f"{self.url.rstrip('/')}/xmlrpc/2"
        transport = self.transport()
        common = client.ServerProxy(f"{base_url}/common", transport, allow_none=True)
        user_id = common.authenticate(self.database, self.user, password, {})
        if not user_id:
            raise LoginRefused(f"the target refused the login to {self.database}")
        object_url = urlsplit(f"{base_url}/object")

        def send(call: Call) -> list[Reply]:
            arguments = (self.database, user_id, password, *self.methods[call.entity])
            request = _StreamingRequest(arguments, call.records)
            try:
                return transport.request(object_url.netloc, object_url.path, request)[0]
            except client.Fault as fault:
                # Redact the password: a fault can echo the request and is stored in the ledger.
                raise CallFailedError(
                    str(fault.faultString).replace(password, "***")
                ) from None

        return send

    def transport(self) -> client.Transport:
        """Create the HTTP transport for a connection. Override for proxies or client certs."""
        base = (
            client.SafeTransport if self.url.startswith("https:") else client.Transport
        )
        timeout = self.timeout

        class TimeoutTransport(base):
            def make_connection(self, host):
                connection = super().make_connection(host)
                connection.timeout = timeout
                return connection

        return TimeoutTransport()


class _StreamingRequest:
    """The XML request body of an import call, serialized incrementally as it is sent.

    This keeps memory use low for any call size, at the cost of a second pass for Content-Length.
    """

    def __init__(self, arguments: tuple, records: Sequence[Record]) -> None:
        envelope = client.dumps((*arguments, [[None]]), "execute_kw", allow_none=True)
        self._head, _, self._tail = envelope.rpartition("<value><nil/></value>")
        self._records = records

    def __iter__(self) -> Iterator[bytes]:
        yield self._head.encode()
        for chunk in batched(self._records, _RECORDS_PER_WRITE):
            yield "".join(map(_to_xml_value, chunk)).encode()
        yield self._tail.encode()

    def __len__(self) -> int:
        return sum(map(len, self))


def _to_xml_value(record: Record) -> str:
    params_xml = client.dumps((record,), allow_none=True)
    return params_xml[params_xml.index("<value>") : params_xml.rindex("</param>")]
