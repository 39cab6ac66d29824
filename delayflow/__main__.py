import sys

from delayflow.cli import main

sys.exit(main())
