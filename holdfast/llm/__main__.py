from holdfast.cli import main
from holdfast.llm import jobs

main(modules=[jobs])
