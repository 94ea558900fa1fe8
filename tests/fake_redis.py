"""A fake Redis client that logs writes to a directory, so all processes share the same state."""

import pickle
import time
from collections.abc import Iterator
from pathlib import Path

_READ_COMMANDS = ("exists", "get", "lrange", "zcard", "zrange", "zrevrange")


def _execute_command(store: dict, command: tuple):
    match command:
        case "set", key, value:
            store[key] = value
        case "incrby", key, amount:
            store[key] = store.get(key, 0) + amount
        case "zadd", key, members:
            store.setdefault(key, {}).update(members)
        case "eval", _, 2, source, target:
            for member, score in store.pop(source, {}).items():
                store[target][member] = (
                    store.setdefault(target, {}).get(member, 0) + score
                )
        case "lpush", key, *values:
            store[key] = values[::-1] + store.get(key, [])
        case "ltrim", key, start, stop:
            store[key] = store[key][start : stop + 1]
        case "rename", key, new_key:
            store[new_key] = store.pop(key)
        case "unlink", *keys:
            for key in keys:
                store.pop(key, None)
        case "exists", key:
            return key in store
        case "get", key:
            return str(store[key]).encode() if key in store else None
        case "lrange", key, start, stop:
            return [entry.encode() for entry in store.get(key, [])[start : stop + 1]]
        case "zcard", key:
            return len(store.get(key, {}))
        case ("zrange" | "zrevrange") as operation, key, start, stop:
            members = [
                (float(score), name.encode())
                for name, score in store.get(key, {}).items()
            ]
            members.sort(reverse=operation == "zrevrange")
            return [(name, score) for score, name in members[start : stop + 1]]
        case _:
            raise ValueError(command)
    return None


class FakeRedis:
    """A fake client, or a pipeline if ``transaction`` is given. Only transactions are atomic."""

    def __init__(self, log_dir: Path, transaction: bool | None = None):
        self._folder = log_dir
        self._transaction = transaction
        self._queued = []

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        return False

    def __getattr__(self, name: str):
        def send_command(*args, withscores=True):
            if name not in ("watch", "multi"):
                self._queued.append((name, *args))
            return self.execute()[0] if self._transaction is None else self

        return send_command

    def pipeline(self, transaction: bool) -> "FakeRedis":
        return FakeRedis(self._folder, transaction)

    def execute(self) -> list:
        commands, self._queued = self._queued, []
        if all(command[0] in _READ_COMMANDS for command in commands):
            *_, store = self.history()
            return [_execute_command(store, command) for command in commands]
        batches = (
            [commands] if self._transaction else [[command] for command in commands]
        )
        (self._folder / f"{time.time_ns()}-{id(self)}").write_bytes(
            pickle.dumps(batches)
        )
        return [None] * len(commands)

    def history(self) -> Iterator[dict]:
        """Replay the log one atomic batch at a time, yielding every state a reader could observe."""
        store: dict = {}
        yield store
        for log_file in sorted(self._folder.iterdir()):
            for batch in pickle.loads(log_file.read_bytes()):
                for command in batch:
                    _execute_command(store, command)
                yield store

    def content(self) -> dict:
        """Return the current keys and values, excluding the writer's ``:state`` key."""
        *_, store = self.history()
        return {
            key: value for key, value in store.items() if not key.endswith(":state")
        }
