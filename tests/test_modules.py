"""Check module attribute references statically, since a stale one inside a function only fails when it is called."""

from __future__ import annotations

import ast
import inspect
import pkgutil
from collections.abc import Iterator
from importlib import import_module
from types import ModuleType

import reachmart


def find_missing_members(module: ModuleType) -> Iterator[str]:
    for definition in ast.parse(inspect.getsource(module)).body:
        nodes = list(ast.walk(definition))
        local_names = {node.arg for node in nodes if isinstance(node, ast.arg)}
        local_names |= {
            node.id
            for node in nodes
            if isinstance(node, ast.Name) and isinstance(node.ctx, ast.Store)
        }
        for node in nodes:
            if isinstance(node, ast.Attribute) and isinstance(node.value, ast.Name):
                owner = (
                    None
                    if node.value.id in local_names
                    else vars(module).get(node.value.id)
                )
                if isinstance(owner, ModuleType) and not hasattr(owner, node.attr):
                    yield f"{module.__name__}:{node.lineno} {ast.unparse(node)}"


def test_all_referenced_module_attributes_exist():
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(reachmart.__path__, "reachmart.")
    ]
    modules = [
        import_module(name) for name in module_names if not name.endswith("__main__")
    ]
    assert [
        reference for module in modules for reference in find_missing_members(module)
    ] == []
