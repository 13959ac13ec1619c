"""Retry and backoff policy for the collector's archive API requests."""

from dataclasses import dataclass

# HTTP status codes that the collector handles. Any other status is a non-retryable failure.
SUCCESS = 200
RATE_LIMITED = 429
SERVER_ERRORS = (500, 502, 503, 504)


@dataclass(frozen=True)
class RetryPolicy:
    """Linear backoff policy: after attempt ``n``, the collector waits ``n * step`` seconds."""

    max_attempts: int = 6
    connection_error_step: int = 10
    rate_limit_step: int = 60
    rate_limit_jitter: int = 60
    server_error_step: int = 20

    def wait_steps(self) -> dict[int | None, int]:
        """Return the backoff step for each retryable status; ``None`` represents a connection error."""
        return {
            None: self.connection_error_step,
            RATE_LIMITED: self.rate_limit_step,
            **dict.fromkeys(SERVER_ERRORS, self.server_error_step),
        }


DEFAULT_POLICY = RetryPolicy()
