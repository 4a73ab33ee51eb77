from wagebasket.cli import main
from wagebasket.jobs import find_jobs_in_modules
from wagebasket.llm import jobs

main(jobs=find_jobs_in_modules(jobs))
