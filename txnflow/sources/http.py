"""HTTP clients that tasks use, and a stand-in receiver for dry runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import NamedTuple


class Response(NamedTuple):
    """An answer. If none came, `status` is None and `error` tells why."""

    status: int | None
    body: bytes | None = None
    error: str | None = None

    @property
    def accepted(self) -> bool:
        return self.status is not None and self.status < 400

    @property
    def worth_retrying(self) -> bool:
        """No answer, too many requests or a server error. Other refusals would only repeat."""
        return self.status is None or self.status == 429 or self.status >= 500


# Takes a method, a URL, a JSON body or None, and a timeout in seconds. It doesn't raise, and
# several threads may use it at once.
Client = Callable[[str, str, bytes | None, float], Response]
# Opens a client. It is sent to the executors, and each task calls it once.
Transport = Callable[[], AbstractContextManager[Client]]


@contextmanager
def network() -> Iterator[Client]:
    """The real transport: one connection pool, reused for all requests of a task."""
    try:
        import requests
    except ImportError as error:
        raise ImportError("HTTP needs the requests package on every machine") from error

    with requests.Session() as session:

        def send(method: str, url: str, body: bytes | None, timeout: float) -> Response:
            headers = {} if body is None else {"Content-Type": "application/json"}
            try:
                answer = session.request(
                    method, url, data=body, headers=headers, timeout=timeout
                )
            except requests.RequestException as error:
                return Response(None, error=type(error).__name__)
            return Response(answer.status_code, answer.content)

        yield send


def echo_transport(status_for: Callable[[bytes], int] = lambda body: 200) -> Transport:
    """A healthy receiver that needs no server, and answers each POST with the body that it got.

    Answers are stored with the receipts, so a dry run keeps every request on whatever file
    system the cluster shares. `status_for` can refuse bodies, to rehearse an outage.
    """

    def send(method: str, url: str, body: bytes | None, timeout: float) -> Response:
        return Response(200) if body is None else Response(status_for(body), body)

    return lambda: nullcontext(send)
