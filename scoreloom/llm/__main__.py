"""Command-line entry point for the corpus jobs."""

import argparse

from scoreloom.cli import dispatch_job
from scoreloom.llm.jobs import JOBS

parser = argparse.ArgumentParser(
    prog="scoreloom.llm", description="Prepare a text corpus for training on Spark."
)
dispatch_job(parser, {job.__name__: job for job in JOBS}, None)
