"""Every module imports without a running Spark session."""

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def test_modules_import_without_a_session():
    code = (
        "import importlib, pkgutil, storepulse\n"
        "for m in pkgutil.walk_packages(storepulse.__path__, 'storepulse.'):\n"
        "    importlib.import_module(m.name)\n"
    )
    result = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr
