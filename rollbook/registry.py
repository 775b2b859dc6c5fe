"""Registry of built-in queries and streams, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "quality",
    "reconcile",
    "matching",
    "runlogs",
    "estimates",
)


def get_public_functions(module_name: str) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and name[0] != "_"
    }


def get_builtin_queries() -> dict[str, Callable]:
    """Return the functions in the `queries` modules. Each takes a session and a data directory."""
    queries = {}
    for package in QUERY_PACKAGES:
        queries |= get_public_functions(f"rollbook.{package}.queries")
    return queries


def get_builtin_streams() -> dict[str, Callable]:
    """Return the functions that start a stream over a data directory."""
    return get_public_functions("rollbook.streaming.landed")
