"""Cache expensive objects, such as models, in Python workers for reuse across tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_scope: ContextVar[list[Broadcast] | None] = ContextVar("broadcast_scope", default=None)


def create_scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast that is destroyed when the enclosing ``broadcast_scope``, if any, exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if (broadcasts := _scope.get()) is not None:
        broadcasts.append(broadcast)
    return broadcast


@contextmanager
def broadcast_scope() -> Iterator[None]:
    """Destroy the block's scoped broadcasts on exit instead of waiting for garbage collection."""
    token = _scope.set(broadcasts := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily calls ``factory(*args)`` once per worker.

    The arguments must be plain data of a fixed size. They are sent as a broadcast, which a worker
    retains for as long as its tasks use it. The cached object shares the broadcast's lifetime.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
