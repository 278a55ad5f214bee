"""Fault injection helpers that crash a job at a chosen point."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest import mock

from tallywatch.sources.files import HadoopFileSystem


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def inject_crash(target: object, method_name: str) -> AbstractContextManager:
    """Patch a method to raise ``SimulatedCrash`` instead of running."""
    return mock.patch.object(target, method_name, side_effect=SimulatedCrash)


@contextmanager
def crash_at_file_step(step: int) -> Iterator[None]:
    """Crash just before the file system mutation with zero-based index ``step``."""
    step_counter = count()

    def wrap_with_crash(original):
        def wrapper(*args):
            if next(step_counter) == step:
                raise SimulatedCrash
            return original(*args)

        return wrapper

    patches = {
        name: wrap_with_crash(getattr(HadoopFileSystem, name))
        for name in ("move", "make_folder")
    }
    with mock.patch.multiple(HadoopFileSystem, **patches):
        yield
