"""HTTP client for posting events to a lineage collector."""

import urllib.error
import urllib.request
from collections.abc import Callable

# Takes a JSON event and a timeout in seconds, and returns the collector's HTTP status code.
Sender = Callable[[str, float], int]

# Collector API: the endpoint path, the status codes that confirm an event was stored, and the request timeout.
COLLECTOR_PATH = "/api/v1/lineage"
SUCCESS_STATUS_CODES = (200, 201)
TIMEOUT_SECONDS = 5.0


def http_sender(collector_url: str) -> Sender:
    """Return a sender that posts each event to the collector at the given base URL."""
    endpoint = collector_url.rstrip("/") + COLLECTOR_PATH

    def send(payload: str, timeout: float) -> int:
        request = urllib.request.Request(
            endpoint, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status
        except urllib.error.HTTPError as error:
            return error.code

    return send
