"""HTTP client for single GET attempts over keep-alive connections, with failure classification."""

import socket
import ssl
import threading
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.parse import SplitResult, quote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

from gaugehouse import __version__

# Status codes that fail an attempt. All of them are retried, including 404.
FAILURE_STATUSES = range(400, 600)
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 10

# Exception types for each cause of transport failure. Order matters: the first match is used.
EXCEPTIONS_BY_CAUSE = {
    "timeout": TimeoutError,
    "dns": socket.gaierror,
    "tls": ssl.SSLError,
    "connection": (OSError, HTTPException),
}


class Reply(NamedTuple):
    """The result of one attempt. Without a response, `status` is None and `error` and `message` may give the reason."""

    status: int | None = None
    body: str | None = None
    error: str | None = None
    message: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether a response was received that needs no retry."""
        return self.status is not None and self.status not in FAILURE_STATUSES

    @property
    def cause(self) -> str:
        """The failure cause: 'http' if there is a status, otherwise a key of `EXCEPTIONS_BY_CAUSE` or 'unknown'."""
        if self.status is not None:
            return "http"
        return self.error if self.error in EXCEPTIONS_BY_CAUSE else "unknown"


class HttpClient:
    """Sends one request attempt per call. Each thread keeps its last connection open until the client is released."""

    def __init__(self, timeout_seconds: float):
        self.timeout_seconds = timeout_seconds
        self._kept = threading.local()

    def __reduce__(self):
        return type(self), (self.timeout_seconds,)

    def __call__(self, request: dict, attempt: int) -> Reply:
        """GET the request's `url`, following redirects. Failures are returned as a `Reply` rather than raised."""
        url = request["url"]
        try:
            for _ in range(1 + MAX_REDIRECTS):
                response = self._get(urlsplit(quote(url, safe="%/:?&=[]+,;@")))
                body = response.read().decode("utf-8-sig", errors="replace")
                if response.status not in REDIRECT_STATUSES or not response.getheader(
                    "Location"
                ):
                    return Reply(response.status, body, message=response.reason)
                url = urljoin(url, response.getheader("Location"))
            return Reply(message=f"More than {MAX_REDIRECTS} redirects")
        except (OSError, HTTPException, ValueError) as error:
            self._disconnect()
            cause = next(
                (
                    name
                    for name, exc_type in EXCEPTIONS_BY_CAUSE.items()
                    if isinstance(error, exc_type)
                ),
                None,
            )
            return Reply(error=cause, message=f"{type(error).__name__}: {error}")

    def _get(self, parsed_url: SplitResult) -> HTTPResponse:
        is_reused = getattr(self._kept, "origin", None) == parsed_url[:2]
        if not is_reused:
            self._disconnect()
            self._kept.connection, self._kept.origin = (
                connect(parsed_url, self.timeout_seconds),
                parsed_url[:2],
            )
        try:
            target = parsed_url._replace(
                scheme="", netloc="", path=parsed_url.path or "/"
            ).geturl()
            self._kept.connection.request(
                "GET", target, headers={"User-Agent": f"gaugehouse/{__version__}"}
            )
            return self._kept.connection.getresponse()
        except (ConnectionError, ssl.SSLEOFError):
            if not is_reused:
                raise
        # The server closed an idle connection. Reconnect without counting this as a failed attempt.
        self._disconnect()
        return self._get(parsed_url)

    def _disconnect(self) -> None:
        if getattr(self._kept, "origin", None):
            self._kept.origin = None
            self._kept.connection.close()


def connect(parsed_url: SplitResult, timeout_seconds: float) -> HTTPConnection:
    """Create a connection to the URL's host, tunnelling through the proxy set for it in the environment, if any."""
    if parsed_url.scheme not in ("http", "https"):
        raise ValueError(f"{parsed_url.geturl()} is no web address.")
    connection_cls = HTTPSConnection if parsed_url.scheme == "https" else HTTPConnection
    proxy = getproxies().get(parsed_url.scheme)
    if not proxy or proxy_bypass(parsed_url.netloc):
        return connection_cls(parsed_url.netloc, timeout=timeout_seconds)
    connection = connection_cls(
        urlsplit(proxy).netloc or proxy, timeout=timeout_seconds
    )
    connection.set_tunnel(parsed_url.netloc)
    return connection
