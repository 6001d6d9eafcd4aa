from wickline import cli
from wickline.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs], program="wickline.llm")
