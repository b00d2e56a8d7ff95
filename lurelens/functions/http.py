"""Per-URL HTTP helpers run inside ``mapInPandas`` tasks (see
``lurelens.sources.fetch``).  They use only the standard library and pandas,
so they can be shipped to executors by value."""

from __future__ import annotations

import http.client
import ipaddress
import re
import socket
import ssl
import time
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urljoin, urlsplit

import pandas as pd

FETCHED_COLUMNS = ("url", "final_url", "fetched_at", "status_code", "content_type", "body", "error",
                   "elapsed_ms")


@dataclass
class Response:
    """An answer; ``location`` is where a redirect leads."""

    status_code: int | None
    body: bytes | None
    content_type: str | None = None
    final_url: str | None = None
    location: str | None = None


Transport = Callable[[str, float, "int | None"], Response]
Resolver = Callable[[str], list[str]]
# Makes one request to a checked address and follows no redirect.
Send = Callable[[str, str], Response]


class FetchError(Exception):
    """A transport failure reported as the ``error`` column (e.g. 'timeout')."""


def failure_text(err: Exception) -> str:
    """What to report of a failure.  Functions shipped by value bring classes of their
    own, so a transport failure is known by its name."""
    known = any(c.__name__ == FetchError.__name__ for c in type(err).__mro__)
    return str(err) if known else f"{type(err).__name__}: {err}"


def resolve_host(host: str) -> list[str]:
    """Every address of a host name, as the system resolves it."""
    return [info[4][0] for info in socket.getaddrinfo(host, None, type=socket.SOCK_STREAM)]


def url_host_name(url: str) -> str:
    """The host of an http(s) URL in lower case, without user information and port."""
    found = re.match(r"(?i)https?://([^/?#]*)", url)
    authority = found[1].rpartition("@")[2].lower() if found else ""
    return authority[:authority.find("]") + 1] if authority.startswith("[") else authority.partition(":")[0]


def literal_address(host: str) -> str | None:
    """The address that a host spells out, in any notation that systems accept: short,
    decimal, octal, hexadecimal, or with full-width digits; None for names."""
    host = unicodedata.normalize("NFKC", host).replace("\u3002", ".").strip("[]").partition("%")[0].removesuffix(".")
    try:
        return str(ipaddress.ip_address(host))
    except ValueError:
        number = r"(0x[0-9a-f]+|[0-9]+)"
        try:
            return socket.inet_ntoa(socket.inet_aton(host)) if re.fullmatch(rf"{number}(\.{number}){{0,3}}", host) else None
        except OSError:
            return None


def is_public(address: str) -> bool:
    """Whether an address is publicly routable, and the IPv4 address within it, too."""
    found = ipaddress.ip_address(address.partition("%")[0])
    inner = None
    if found.version == 6:
        inner = found.ipv4_mapped or found.sixtofour
        if any(found in ipaddress.ip_network(net) for net in ("::/96", "64:ff9b::/96")):
            inner = ipaddress.ip_address(int(found) & 0xFFFFFFFF)
    return all(a.is_global and not a.is_multicast for a in (found, inner) if a is not None)


def public_address(url: str, resolve: Resolver = resolve_host) -> str:
    """An address to connect to for a URL; ``private_host`` when the host has any that
    is not public."""
    host = url_host_name(url)
    if not host:
        raise FetchError("bad_url")
    if host.removesuffix(".").split(".")[-1] == "localhost":
        raise FetchError("private_host")
    literal = literal_address(host)
    try:
        addresses = [literal] if literal else resolve(host)
    except (OSError, UnicodeError) as err:
        raise FetchError("dns") from err
    if not addresses:
        raise FetchError("dns")
    if not all(map(is_public, addresses)):
        raise FetchError("private_host")
    return addresses[0]


def fetch_public(url: str, send: Send, resolve: Resolver = resolve_host, max_redirects: int = 10) -> Response:
    """GET a URL and follow its redirects.  Before each request the host is checked, and
    ``send`` gets the address that was checked, so a name that resolves differently a
    moment later leads nowhere else."""
    for _ in range(max_redirects + 1):
        reply = send(url, public_address(url, resolve))
        if reply.location is None:
            reply.final_url = reply.final_url or url
            return reply
        url = urljoin(url, reply.location)
    raise FetchError("too_many_redirects")


def send_request(url: str, address: str, timeout: float, max_bytes: int | None = None) -> Response:
    """One GET request to ``address``.  A body over ``max_bytes``, if that is given,
    fails and is never cut."""
    parts = urlsplit(url)
    secure = parts.scheme.lower() == "https"
    connection = http.client.HTTPConnection(parts.hostname, timeout=timeout)
    try:
        connection.sock = socket.create_connection((address, parts.port or (443 if secure else 80)), timeout)
        if secure:
            connection.sock = ssl.create_default_context().wrap_socket(connection.sock, server_hostname=parts.hostname)
        path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        connection.request("GET", path, headers={"Host": parts.netloc.rpartition("@")[2], "User-Agent": "lurelens/0.1"})
        reply = connection.getresponse()
        body = reply.read() if max_bytes is None else reply.read(max_bytes + 1)
        if max_bytes is not None and len(body) > max_bytes:
            raise FetchError("size_limit")
        moved = reply.getheader("Location") if reply.status in (301, 302, 303, 307, 308) else None
        return Response(reply.status, body, reply.getheader("Content-Type"), location=moved)
    except TimeoutError as err:
        raise FetchError("timeout") from err
    finally:
        connection.close()


def public_transport(url: str, timeout: float, max_bytes: int | None = None) -> Response:
    """GET with the standard library, from public hosts only."""
    return fetch_public(url, lambda url, address: send_request(url, address, timeout, max_bytes))


def fetch_batches(transport: Transport, timeout: float, max_bytes: int | None):
    """A ``mapInPandas`` function requesting every URL of each batch once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                started = time.time()
                try:
                    reply = transport(url, timeout, max_bytes)
                    row = (url, reply.final_url or url, pd.Timestamp.now(tz="UTC"), int(reply.status_code),
                           reply.content_type, bytes(reply.body) if reply.body is not None else b"", None)
                except Exception as err:  # every failure becomes a row
                    row = (url, None, pd.Timestamp.now(tz="UTC"), None, None, None, failure_text(err))
                rows.append(row + (int((time.time() - started) * 1000),))
            yield pd.DataFrame(rows, columns=list(FETCHED_COLUMNS))
    return run
