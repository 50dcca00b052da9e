"""Discovery of the library's queries and jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from footfall import jobs, models, plans, streaming
from footfall.streaming.job import StreamJob


def get_queries() -> dict[str, Callable]:
    """Return the built-in queries in `footfall.plans`, keyed by name."""
    return {
        name: query
        for name, query in _iter_public_members(plans, skip="inputs")
        if inspect.isfunction(query)
    }


def get_batch_jobs() -> dict[str, Callable]:
    """Return the batch jobs in `footfall.jobs` and `footfall.models`, keyed by name."""
    return {
        name: job
        for name, job in (
            *_iter_public_members(jobs),
            *_iter_public_members(models, skip="training"),
        )
        if inspect.isfunction(job)
    }


def get_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete `StreamJob` subclasses, keyed by name."""
    classes = {
        name: job
        for name, job in _iter_public_members(streaming, skip="job")
        if inspect.isclass(job)
    }
    return {
        name: job
        for name, job in classes.items()
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }


def _iter_public_members(
    package: ModuleType, skip: str | None = None
) -> Iterator[tuple[str, object]]:
    for module_info in pkgutil.iter_modules(package.__path__):
        if not module_info.ispkg and module_info.name != skip:
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, member in vars(module).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module.__name__
                ):
                    yield name, member
