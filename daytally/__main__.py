import sys

from daytally.cli import main

sys.exit(main())
