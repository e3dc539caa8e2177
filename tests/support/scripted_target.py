"""Fake send targets: one returns the response encoded in the payload, the other records payloads in arrival order."""

import json
import sys
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from tallybridge.sending.targets import SendResult

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTarget:
    def connect(self):
        return nullcontext(lambda payload: SendResult(*json.loads(payload)))


@dataclass
class RecordingTarget:
    """Records each payload and returns a fixed reply, with status 503 if the payload contains `down_for`."""

    path: Path
    reply: str = '{"status":"SUCCESS"}'
    down_for: str = "\0"

    def connect(self):
        return nullcontext(self._send)

    def received(self):
        return [json.loads(line) for line in self.path.read_text().splitlines()]

    def _send(self, payload):
        with self.path.open("a") as log_file:
            log_file.write(f"{payload}\n")
        return SendResult(503 if self.down_for in payload else 200, self.reply)
