"""The library without its text package."""

import subprocess
import sys


def test_nothing_else_imports_the_text_package():
    code = ("import sys, pkgutil, importlib, tagwise\n"
            "for m in pkgutil.walk_packages(tagwise.__path__, 'tagwise.'):\n"
            "    if not m.name.startswith('tagwise.llm'): importlib.import_module(m.name)\n"
            "assert not [m for m in sys.modules if m.startswith('tagwise.llm.')]")
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
