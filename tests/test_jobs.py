"""Check that docs/jobs.md stays in sync with the registered jobs."""

import re
from pathlib import Path

from playmart.jobs import get_all_jobs

JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


def test_every_job_is_documented_with_its_module():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \| `(\w+\.\w+)` \|", JOBS_DOC_PATH.read_text(), re.MULTILINE
    )
    job_modules = {
        name: job.__module__.removeprefix("playmart.")
        for name, job in get_all_jobs().items()
    }
    assert dict(documented_jobs) == job_modules
