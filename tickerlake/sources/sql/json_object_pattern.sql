'\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}'
