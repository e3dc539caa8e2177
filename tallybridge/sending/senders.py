"""Send a partition's payloads sequentially, honoring rate limits and send constraints. Runs on executors."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext

from tallybridge.sending.targets import SendFunction, Target

# The columns a sender reads for each payload, and the result schema for each one it sends.
SENDER_INPUT_COLUMNS = ("payload", "lane", "terms")
SEND_RESULT_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "response": pa.string(),
        "error": pa.string(),
        "sent_at": pa.float64(),
        "free_at": pa.float64(),
    }
)

# Blocks until the given time in seconds, unless it has passed, and returns the current time.
Clock = Callable[[float], float]


def wall_clock(moment: float) -> float:
    """Sleep until `moment` if it is in the future, and return the current Unix time."""
    if (delay := moment - time.time()) > 0:
        time.sleep(delay)
    return max(moment, time.time())


def simulated_clock(moment: float) -> float:
    """Return `moment` without sleeping. Simulated time starts at 0, and sends take no time."""
    return moment


@dataclass(frozen=True)
class RateLimitSchedule:
    """A shared rate limit: one send slot every `gap` seconds from `start`, assigned to senders round-robin.

    Each sender uses only its own share, so no coordination is needed. A `gap` of 0 disables the limit.
    """

    n_senders: int = 1
    start: float = 0
    gap: float = 0


class Sender:
    """Tracks when one connection and its lanes may send again, and which payloads have been delivered."""

    def __init__(
        self,
        send: SendFunction,
        clock: Clock,
        slots: RateLimitSchedule,
        sender_index: int,
    ) -> None:
        self._send, self._clock = send, clock
        self._next_slot = slots.start + sender_index * slots.gap
        self._spacing = slots.n_senders * slots.gap
        self._lane_free_at, self._arrived = {}, set()

    def take(self, payload: str, lane: int, terms: dict | None) -> tuple | None:
        """Send a payload subject to its `terms` (see `courier.build_send_constraints`).

        Returns a tuple matching `SEND_RESULT_SCHEMA`, or None if an unmet dependency defers it to a later run.
        """
        terms = terms or {}
        if terms.get("after") is not None and terms["after"] not in self._arrived:
            return None
        sent_at = self._clock(
            max(
                self._next_slot,
                self._lane_free_at.get(lane, 0),
                terms.get("not_before") or 0,
            )
        )
        result = self._send(payload)
        free_at = self._clock(sent_at) + (terms.get("pause") or 0)
        if self._spacing:
            self._next_slot = sent_at + self._spacing
        if terms.get("pause"):
            self._lane_free_at[lane] = free_at
        if terms.get("name") is not None and result.is_success():
            self._arrived.add(terms["name"])
        return *result, sent_at, free_at


def send_batches(
    target: Target,
    clock: Clock,
    slots: RateLimitSchedule,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each batch and yield the sent rows, with `SENDER_INPUT_COLUMNS` replaced by `SEND_RESULT_SCHEMA` columns."""
    with target.connect() as send:
        sender = Sender(send, clock, slots, TaskContext.get().partitionId())
        for batch in batches:
            results = [
                sender.take(*row)
                for row in zip(
                    *(batch[name].to_pylist() for name in SENDER_INPUT_COLUMNS)
                )
            ]
            sent_batch = batch.drop_columns(list(SENDER_INPUT_COLUMNS)).filter(
                [result is not None for result in results]
            )
            for index, field in enumerate(SEND_RESULT_SCHEMA):
                sent_batch = sent_batch.append_column(
                    field,
                    pa.array(
                        [result[index] for result in results if result], field.type
                    ),
                )
            yield sent_batch
