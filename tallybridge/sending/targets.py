"""Delivery targets for payloads. This module runs on executors and imports nothing from the package."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import Request, urlopen

from pyarrow.fs import FileSystem

# HTTP statuses at or above this value are failures.
MIN_HTTP_ERROR_STATUS = 400

# The fields of an envelope: a payload that carries its own routing information.
ENVELOPE_FIELDS = ("server", "url", "http_method", "content_type", "body")


class SendResult(NamedTuple):
    """The result of sending one payload: the target's response, if any, or the error that prevented delivery."""

    http_status: int | None = None
    response: str | None = None
    error: str | None = None

    def is_success(self) -> bool:
        """Return whether a response was received with a non-error HTTP status, regardless of its body."""
        return (
            self.error is None
            and self.http_status is not None
            and self.http_status < MIN_HTTP_ERROR_STATUS
        )


SendFunction = Callable[[str], SendResult]


class Target(Protocol):
    """A destination for JSON payloads. It must be idempotent, as the same payload may be sent twice."""

    def connect(self) -> AbstractContextManager[SendFunction]:
        """Open a connection for one sender."""


@dataclass(frozen=True)
class HttpTarget:
    """Sends each payload to `url` as the request body or, with `as_query`, as query parameters.

    A `{name}` placeholder in the URL is replaced with the payload field of that name.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    as_query: bool = False
    method: str = "POST"
    timeout_seconds: float = 60

    def connect(self) -> AbstractContextManager[SendFunction]:
        return nullcontext(
            lambda payload: _send_http_request(
                self._request, payload, self.timeout_seconds
            )
        )

    def _request(self, payload: str) -> Request:
        url = re.sub(
            r"\{(\w+)\}",
            lambda match: quote(str(json.loads(payload)[match[1]]), safe=""),
            self.url,
        )
        if self.as_query:
            return Request(
                f"{url}?{urlencode(json.loads(payload))}",
                None,
                dict(self.headers),
                method=self.method,
            )
        return Request(
            url,
            payload.encode(),
            {"Content-Type": "application/json", **self.headers},
            method=self.method,
        )


@dataclass(frozen=True)
class EnvelopeTarget:
    """Reads `ENVELOPE_FIELDS` from each payload and sends the body unchanged, using the envelope's URL and method.

    `authorization` maps servers to their Authorization header. A header is never sent to any other server.
    """

    authorization: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def connect(self) -> AbstractContextManager[SendFunction]:
        return nullcontext(
            lambda payload: _send_http_request(
                self.request, payload, self.timeout_seconds
            )
        )

    def request(self, payload: str) -> Request:
        """Build the HTTP request described by an envelope."""
        server, url, method, content_type, body = map(
            json.loads(payload).get, ENVELOPE_FIELDS
        )
        if urlsplit(url).scheme not in ("http", "https") or not method:
            raise ValueError(f"{method!r} {url!r} is no HTTP request")
        request = Request(
            url,
            (body or "").encode(),
            {"Content-Type": content_type or "text/plain"},
            method=method,
        )
        if server in self.authorization:
            request.add_unredirected_header("Authorization", self.authorization[server])
        return request


class DryRunTarget:
    """Reports success for every payload without sending it, for dry runs."""

    def connect(self) -> AbstractContextManager[SendFunction]:
        return nullcontext(
            lambda _: SendResult(200, '{"status":"OK","message":"rehearsal"}')
        )


@dataclass(frozen=True)
class DropFolderTarget:
    """Writes payloads as JSON Lines to a shared folder, rejecting those with a missing or empty `required` field."""

    uri: str
    required: Sequence[str] = ()

    @contextmanager
    def connect(self) -> Iterator[SendFunction]:
        def write(payload: str) -> SendResult:
            record = json.loads(payload)
            if missing_fields := [
                name for name in self.required if not record.get(name)
            ]:
                return SendResult(
                    error=f"missing parameter: {', '.join(missing_fields)}"
                )
            stream.write(f"{payload}\n".encode())
            return SendResult()

        file_system, folder = FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        file_name = f"{uuid.uuid4().hex}.json"
        # Write to a hidden file first. Readers skip those, so they never see partial output from a failed task.
        with file_system.open_output_stream(
            f"{folder}/.{file_name}", buffer_size=1 << 20
        ) as stream:
            yield write
        file_system.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")


def _send_http_request(
    build_request: Callable[[str], Request], payload: str, timeout_seconds: float
) -> SendResult:
    try:
        request = build_request(payload)
    except (LookupError, TypeError, ValueError) as error:
        return SendResult(error=f"cannot build the request: {error!r}")
    try:
        with _open_url(request, timeout_seconds) as response:
            return SendResult(response.status, response.read().decode(errors="replace"))
    except (OSError, HTTPException, ValueError) as error:
        return SendResult(error=str(error) or type(error).__name__)


def _open_url(request: Request, timeout_seconds: float):
    try:
        return urlopen(request, timeout=timeout_seconds)
    except HTTPError as error_response:
        return error_response
