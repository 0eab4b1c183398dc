"""Registry of built-in queries: every public function of the listed modules, keyed by name."""

import inspect

from feedlens.plans import (
    audiences,
    box_logs,
    cells,
    content,
    counting,
    feed_logs,
    scores,
    streams,
    web_logs,
)

_MODULES = (
    scores,
    audiences,
    content,
    feed_logs,
    web_logs,
    box_logs,
    cells,
    counting,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
