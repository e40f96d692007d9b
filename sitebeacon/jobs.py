"""Registry of reporting jobs by name, discovered from the `@command` functions in the job packages."""

from importlib import import_module
from pkgutil import iter_modules

from sitebeacon.commands import COMMANDS

JOB_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "sites",
    "monitoring",
    "health",
    "portfolio",
    "streaming",
    "models",
)


def _discover_jobs() -> dict:
    for package in (
        import_module(f"sitebeacon.{package_name}") for package_name in JOB_PACKAGES
    ):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(COMMANDS.items()))


JOBS = _discover_jobs()
