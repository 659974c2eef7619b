"""Run a job from the command line or with spark-submit."""

from strainloom.cli import main

if __name__ == "__main__":
    main()
