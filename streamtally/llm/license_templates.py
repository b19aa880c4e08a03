"""Wording by which licences are known: ``(label, text, share)``.

A place counts if it holds at least that share of the text's words in order.
"""

# Phrases that name a licence and must stand word for word.
PHRASES = [
    ("mit", "under the mit license", 1.0),
    ("apache-2", "apache license version 2", 1.0),
    ("cc-by-nc", "cc by nc", 1.0),
]

# Usual notices, which people shorten and reword.
NOTICES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License.", 0.8),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", 0.8),
    ("gpl-2", "licensed under the GNU General Public License, version 2", 1.0),
    ("gpl-3", "licensed under the GNU General Public License, version 3", 1.0),
    ("gpl-3", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
              "as published by the Free Software Foundation, either version 3 of the License", 0.9),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", 0.8),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction", 0.8),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", 0.9),
]
