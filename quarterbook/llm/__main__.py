from quarterbook.cli import main
from quarterbook.llm.jobs import JOBS

main(jobs=JOBS)
