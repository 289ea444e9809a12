"""The library's queries and jobs by name, as the command line offers them.

A query is a public function of a plan module that takes a session and a data folder and returns a DataFrame. A job is
one named ``run_...``: it takes a session and its own paths and settings, and writes its results.
"""

import inspect

from meridian.plans import accidents, climate, graph, learning, mail
from meridian.streaming import jobs


def _functions(*modules) -> dict:
    return {name: f for module in modules for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith("_")}


def _is_query(function) -> bool:
    signature = inspect.signature(function)
    return list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"


JOBS = {name: f for name, f in _functions(accidents, climate, graph, mail, jobs).items() if name.startswith("run_")}
QUERIES = {name: f for name, f in _functions(accidents, climate, graph, learning, mail).items()
           if _is_query(f) and name not in JOBS}
